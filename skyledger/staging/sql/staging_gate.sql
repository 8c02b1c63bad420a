-- uses: reconcile_ledger
WITH paths AS (
    SELECT source_file, try_cast(split_part(source_file, '/', 2) AS DATE) AS folder_date
    FROM (
        SELECT source_file FROM flights_raw
        UNION SELECT source_file FROM etl_load_log WHERE flow_name = 'stg_flights_raw'
    )
    WHERE regexp_full_match(source_file, 'flights/\d{4}-\d\d-\d\d/.*\.csv\.gz')
        AND folder_date IS NOT NULL
),
codes AS (SELECT iata_code FROM airports WHERE iata_code IS NOT NULL),
folders AS (
    SELECT
        folder_date,
        count(DISTINCT f.source_file) AS files,
        count(flight_raw_id) AS staged_rows,
        count(flight_raw_id) - count(flight_dt) AS null_dates,
        min(flight_dt) AS min_flight_dt,
        max(flight_dt) AS max_flight_dt,
        count(DISTINCT origin_code) FILTER (origin_code NOT IN (FROM codes)) AS missing_origins,
        count(DISTINCT dest_code) FILTER (dest_code NOT IN (FROM codes)) AS missing_dests,
        min(r.source_file) AS faulty_file,
        arg_min(r.verdict, r.source_file) AS ledger_fault
    FROM paths
    LEFT JOIN flights_raw AS f ON f.source_file = paths.source_file
    LEFT JOIN reconcile_ledger AS r ON r.source_file = f.source_file AND r.verdict <> 'ok'
    GROUP BY folder_date
),
assessed AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM airports) THEN 'no_airports'
        WHEN NOT EXISTS (FROM codes) THEN 'no_iata_codes'
        WHEN staged_rows = 0 THEN 'no_rows'
        WHEN null_dates > 0 THEN 'null_flight_dt'
        ELSE coalesce(ledger_fault, 'passed')
    END AS verdict
    FROM folders
)
SELECT
    * EXCLUDE (faulty_file, ledger_fault),
    if(verdict = ledger_fault, faulty_file, NULL) AS failed_file
FROM assessed
