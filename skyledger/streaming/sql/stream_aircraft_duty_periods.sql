-- uses: timed_flights
WITH gaps AS (
    SELECT
        *,
        epoch_ms(departure)
            - lag(epoch_ms(departure)) OVER (PARTITION BY tail_num ORDER BY departure)
            > 6 * 3600000 AS follows_rest
    FROM timed_flights
    WHERE NOT cancelled AND tail_num IS NOT NULL AND departure IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (follows_rest) OVER (PARTITION BY tail_num ORDER BY departure) AS duty
    FROM gaps
)
SELECT
    tail_num,
    min(departure) AS first_departure,
    max(departure) AS last_departure,
    count(*) AS flights,
    sum(distance)::DECIMAL(22, 2) AS miles,
    count(*) FILTER (dep_delay_min > 0) AS delayed_flights
FROM numbered
GROUP BY tail_num, duty
