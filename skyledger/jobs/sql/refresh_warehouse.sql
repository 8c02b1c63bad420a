-- uses: staging_daily_run, dry_run_flight_files
-- uses: stage_flight_records as flights_raw, load_airports as airports, mart_memberships
WITH RECURSIVE runs AS (
    SELECT folder_date AS run_date, row_number() OVER (ORDER BY folder_date) AS run_no
    FROM staging_daily_run
    WHERE status = 'passed'
),
seen AS (
    SELECT m.*, run_no
    FROM mart_memberships AS m
    JOIN dry_run_flight_files USING (source_file)
    JOIN runs ON folder_date <= run_date
    WHERE reached
),
marks(fact, run_no, mark) AS (
    SELECT DISTINCT fact, 1::BIGINT, NULL::DATE FROM seen
    UNION ALL
    SELECT m.fact, m.run_no + 1, greatest(m.mark, (
        SELECT max(flight_date) FROM seen
        WHERE seen.fact = m.fact AND seen.run_no = m.run_no AND (m.run_no = 1 OR flight_dt > m.mark)
    ))
    FROM marks AS m SEMI JOIN runs USING (run_no)
),
stored AS (
    SELECT
        batches.*,
        run_date,
        (carrier_flight_number, instant, origin_airport_dk, fact) AS fact_key,
        carrier_flight_number IS NULL OR instant IS NULL OR origin_airport_dk IS NULL AS has_null
    FROM (
        FROM seen JOIN marks USING (fact, run_no) WHERE run_no = 1 OR flight_dt > mark
    ) AS batches
    JOIN runs ON batches.run_no <= runs.run_no
    QUALIFY has_null OR batches.run_no = max(batches.run_no) OVER (PARTITION BY run_date, fact_key)
),
tested AS (
    SELECT
        run_date AS folder_date,
        count(DISTINCT fact_key) FILTER (NOT has_null) = count(fact) AS passed,
        count(*) FILTER (NOT cancelled) AS performed,
        count(*) FILTER (cancelled) AS called_off,
        if(passed, count(DISTINCT mart_group) FILTER (NOT cancelled), NULL) AS delays,
        if(passed, count(DISTINCT mart_group) FILTER (cancelled), NULL) AS cancellations
    FROM runs LEFT JOIN stored USING (run_date)
    GROUP BY run_date
)
SELECT
    folder_date,
    CASE passed WHEN true THEN 'success' WHEN false THEN 'detail_failed' ELSE 'staging_failed' END
        AS status,
    staged_rows,
    coalesce(last_value(performed IGNORE NULLS) OVER so_far, 0) AS performed_rows,
    coalesce(last_value(called_off IGNORE NULLS) OVER so_far, 0) AS cancelled_rows,
    coalesce(last_value(delays IGNORE NULLS) OVER so_far, 0) AS delay_mart_rows,
    coalesce(last_value(cancellations IGNORE NULLS) OVER so_far, 0) AS cancellation_mart_rows
FROM staging_daily_run LEFT JOIN tested USING (folder_date)
WINDOW so_far AS (ORDER BY folder_date)
