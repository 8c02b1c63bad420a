WITH calendar AS (
    SELECT unnest(generate_series(min(flight_dt), max(flight_dt), INTERVAL 1 DAY))::DATE
        AS flight_dt
    FROM flights_raw
),
loads AS (
    SELECT
        *,
        timezone('UTC', loaded_at)::DATE
            > timezone('UTC', min(loaded_at) OVER (PARTITION BY flight_dt))::DATE AS is_late
    FROM flights_raw
)
SELECT
    flight_dt,
    count(flight_raw_id) AS rows_cnt,
    count(DISTINCT source_file) AS files,
    rows_cnt = 0 AS is_gap,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at,
    count(*) FILTER (is_late) AS late_rows
FROM calendar LEFT JOIN loads USING (flight_dt)
GROUP BY flight_dt
