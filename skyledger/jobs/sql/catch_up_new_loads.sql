-- uses: staged_and_waiting_flights as flights_raw, mart_memberships
WITH keyed AS (
    SELECT *, is_new OR NOT EXISTS (
        FROM mart_memberships AS later
        WHERE later.is_new
            AND later.fact = own.fact
            AND later.carrier_code = own.carrier_code
            AND later.carrier_flight_number = own.carrier_flight_number
            AND later.instant = own.instant
            AND later.origin_airport_dk = own.origin_airport_dk
    ) AS is_kept
    FROM mart_memberships AS own
)
SELECT
    stage,
    stages.mart,
    count(DISTINCT mart_group) AS mart_rows,
    count(flight_raw_id) AS flights,
    min(flight_date) AS min_flight_date,
    max(flight_date) AS max_flight_date
FROM (
    SELECT stage, unnest(['flight_delays', 'flight_cancellations']) AS mart
    FROM (VALUES ('before'), ('after')) AS names(stage)
) AS stages
LEFT JOIN keyed ON keyed.mart = stages.mart AND if(stage = 'before', NOT is_new, is_kept)
GROUP BY ALL
