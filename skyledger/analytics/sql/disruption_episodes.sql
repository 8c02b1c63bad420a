WITH bad_days AS (
    SELECT
        origin_code,
        flight_dt,
        count(*) AS scheduled,
        count(*) FILTER (cancelled OR dep_delay_min >= 60) AS disrupted,
        count(*) FILTER (cancelled) AS called_off,
        flight_dt - (row_number() OVER (PARTITION BY origin_code ORDER BY flight_dt))::INT
            AS episode
    FROM flights_raw
    WHERE origin_code IS NOT NULL AND flight_dt IS NOT NULL AND cancelled IS NOT NULL
    GROUP BY origin_code, flight_dt
    HAVING disrupted >= greatest(2, scheduled / 4)
)
SELECT
    origin_code,
    min(flight_dt) AS start_dt,
    max(flight_dt) AS end_dt,
    count(*)::INT AS length_days,
    sum(scheduled)::BIGINT AS flights,
    sum(disrupted)::BIGINT AS disrupted_flights,
    sum(called_off)::BIGINT AS cancelled_flights,
    first(flight_dt ORDER BY disrupted DESC, flight_dt) AS worst_dt
FROM bad_days
GROUP BY origin_code, episode
