-- uses: current_flights
WITH services AS (
    SELECT
        carrier_code, carrier_flight_number, origin_code, dest_code,
        count(*) AS flights,
        count(*) FILTER (dep_delay_min > 0) AS delayed_flights,
        (round(10000 * delayed_flights / flights) / 100)::DECIMAL(12, 2) AS delayed_pct,
        (round(avg(dep_delay_min * 100)) / 100)::DECIMAL(12, 2) AS avg_delay_mins
    FROM current_flights
    WHERE NOT cancelled
        AND carrier_code || carrier_flight_number || origin_code || dest_code IS NOT NULL
    GROUP BY carrier_code, carrier_flight_number, origin_code, dest_code
    HAVING flights >= 10
)
SELECT
    carrier_code,
    row_number() OVER (
        PARTITION BY carrier_code
        ORDER BY delayed_pct DESC, flights DESC, carrier_flight_number, origin_code, dest_code
    )::INT AS place,
    * EXCLUDE (carrier_code)
FROM services
QUALIFY place <= 10
