-- uses: current_timed_flights
WITH taxiing AS (
    SELECT *, departure + to_microseconds((taxi_out_min * 100)::BIGINT * 600000) AS take_off
    FROM current_timed_flights
    WHERE NOT cancelled AND taxi_out_min > 0
),
queues AS (
    SELECT own.flight_raw_id, own.origin_code, own.departure, count(*) AS queue
    FROM taxiing AS own
    JOIN taxiing AS other
        ON other.origin_code = own.origin_code
        AND other.departure <= own.departure AND own.departure < other.take_off
    GROUP BY ALL
)
SELECT
    origin_code,
    timezone('UTC', departure)::DATE AS departure_date,
    count(*) AS departures,
    max(queue) AS peak_queue,
    first(departure ORDER BY queue DESC, departure) AS peak_at,
    (round(avg(queue * 100)) / 100)::DECIMAL(12, 2) AS avg_queue
FROM queues
GROUP BY ALL
