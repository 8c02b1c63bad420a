-- uses: mart_memberships
SELECT
    build_no,
    builds.mart,
    count(DISTINCT mart_group) AS mart_rows,
    count(flight_raw_id) AS flights,
    min(flight_date) AS min_flight_date,
    max(flight_date) AS max_flight_date
FROM (
    SELECT build_no, unnest(['flight_delays', 'flight_cancellations']) AS mart
    FROM (VALUES (1), (2)) AS numbers(build_no)
) AS builds
LEFT JOIN mart_memberships AS m
    ON m.mart = builds.mart AND (build_no = 2 OR loaded_at < TIMESTAMPTZ '2026-02-01 00:00:00+00')
GROUP BY ALL
