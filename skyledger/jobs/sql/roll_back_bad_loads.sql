-- uses: reconcile_ledger, flight_successes, mart_memberships
WITH entries AS (
    SELECT 'flights_raw' AS table_name, flight_dt AS flight_date, source_file FROM flights_raw
    UNION ALL
    SELECT 'etl_load_log', flight_dt, source_file FROM flight_successes
    UNION ALL
    SELECT fact, flight_date, source_file FROM mart_memberships
)
SELECT
    table_name,
    flight_date,
    count(*) AS rows_before,
    count(*) FILTER (verdict = 'ok') AS rows_after,
    NULL::BIGINT AS flights_after
FROM entries JOIN reconcile_ledger USING (source_file)
GROUP BY ALL
UNION ALL
SELECT
    mart,
    flight_date,
    count(DISTINCT mart_group),
    count(DISTINCT mart_group) FILTER (verdict = 'ok'),
    count(*) FILTER (verdict = 'ok')
FROM mart_memberships JOIN reconcile_ledger USING (source_file)
GROUP BY ALL
