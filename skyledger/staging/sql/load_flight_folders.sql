-- uses: dry_run_flight_files, stage_flight_records, flight_successes
WITH alone AS (
    SELECT * REPLACE (
        CASE
            WHEN source_file IN (SELECT source_file FROM flight_successes) THEN 'skipped'
            ELSE if(fault IS NULL, 'loaded', 'failed')
        END AS outcome
    )
    FROM dry_run_flight_files
),
in_order AS (
    SELECT * REPLACE (
        if(
            source_file > min(source_file) FILTER (outcome = 'failed')
                OVER (PARTITION BY folder_date),
            'not_reached', outcome
        ) AS outcome
    )
    FROM alone
)
SELECT
    source_file,
    folder_date,
    outcome,
    if(outcome = 'failed', fault, NULL) AS fault,
    if(outcome = 'loaded', records, 0) AS rows_loaded,
    if(outcome = 'loaded', flight_dt, NULL) AS flight_dt
FROM in_order LEFT JOIN (FROM stage_flight_records WHERE record_no = 1) USING (source_file)
