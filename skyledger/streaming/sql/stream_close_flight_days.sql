WITH dated AS (
    SELECT *, timezone('UTC', loaded_at)::DATE AS load_date
    FROM flights_raw
    WHERE flight_dt IS NOT NULL
),
assessed AS (
    SELECT *, coalesce(flight_dt + 3 < (
        SELECT max(earlier.flight_dt) FROM dated AS earlier WHERE earlier.load_date < own.load_date
    ), false) AS is_late
    FROM dated AS own
)
SELECT
    flight_dt,
    carrier_code,
    count(*) FILTER (NOT is_late) AS flights,
    count(*) FILTER (NOT is_late AND cancelled) AS cancelled_flights,
    count(*) FILTER (is_late) AS late_rows,
    flight_dt + 3 < max(flight_dt) OVER () AS closed
FROM assessed
GROUP BY flight_dt, carrier_code
