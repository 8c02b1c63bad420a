-- uses: dry_run_flight_files, stage_flight_records, load_airports, dry_run_airports
WITH codes AS (SELECT iata_code FROM load_airports WHERE iata_code IS NOT NULL),
folders AS (
    SELECT
        folder_date,
        count(DISTINCT r.source_file) AS files_loaded,
        count(record_no) AS rows_loaded,
        CASE
            WHEN NOT (SELECT loadable FROM dry_run_airports) THEN 'airports_failed'
            WHEN count(fault) > 0 THEN 'load_failed'
            ELSE if(EXISTS (FROM codes), 'passed', 'gate_failed')
        END AS status,
        count(DISTINCT origin_code) FILTER (origin_code NOT IN (FROM codes)) AS origins,
        count(DISTINCT dest_code) FILTER (dest_code NOT IN (FROM codes)) AS dests
    FROM dry_run_flight_files AS f
    LEFT JOIN (FROM stage_flight_records WHERE (SELECT loadable FROM dry_run_airports)) AS r
        ON r.source_file = f.source_file AND f.reached
    GROUP BY folder_date
)
SELECT
    folder_date,
    CASE
        WHEN status = 'airports_failed' THEN 'failed'
        WHEN folder_date > min(folder_date) OVER () AND EXISTS (FROM load_airports) THEN 'skipped'
        ELSE 'loaded'
    END AS airports_outcome,
    files_loaded,
    rows_loaded,
    (sum(rows_loaded) OVER (ORDER BY folder_date))::BIGINT AS staged_rows,
    status,
    if(status = 'passed', origins, NULL) AS missing_origins,
    if(status = 'passed', dests, NULL) AS missing_dests
FROM folders
