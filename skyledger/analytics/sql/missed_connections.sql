-- uses: current_timed_flights
WITH legs AS (
    FROM current_timed_flights WHERE cancelled IS NOT NULL AND scheduled_arrival IS NOT NULL
)
SELECT
    inbound.dest_code AS airport_code,
    inbound.carrier_code,
    timezone('UTC', inbound.scheduled_arrival)::DATE AS arrival_date,
    count(*) AS connections,
    count(*) FILTER (inbound.cancelled OR outbound.cancelled) AS lost_to_cancellation,
    count(*) FILTER (
        NOT (inbound.cancelled OR outbound.cancelled)
        AND epoch_ms(outbound.departure) < epoch_ms(inbound.arrival) + 30 * 60000
    ) AS lost_to_delay
FROM legs AS inbound
JOIN legs AS outbound
    ON outbound.carrier_code = inbound.carrier_code
    AND outbound.origin_code = inbound.dest_code
    AND outbound.dest_code <> inbound.origin_code
    AND epoch_ms(outbound.scheduled_departure) - epoch_ms(inbound.scheduled_arrival)
        BETWEEN 30 * 60000 AND 180 * 60000
GROUP BY ALL
