-- uses: load_flight_folders, staging_gate
-- Newly loaded files agree with the ledger, so only a folder's old rows can make its checks fail.
WITH folders AS (
    SELECT
        folder_date,
        count(*) FILTER (outcome = 'loaded') AS files_loaded,
        count(*) FILTER (outcome = 'skipped') AS files_skipped,
        sum(rows_loaded)::BIGINT AS rows_loaded,
        min(source_file) FILTER (outcome = 'failed') AS failed_file
    FROM load_flight_folders
    GROUP BY folder_date
),
assessed AS (
    SELECT
        folders.*,
        coalesce(old.staged_rows, 0) AS old_rows,
        CASE
            WHEN folders.failed_file IS NOT NULL THEN 'load_failed'
            WHEN old.verdict NOT IN ('passed', 'no_rows') OR old_rows + rows_loaded = 0
                OR (SELECT count(iata_code) FROM airports) = 0 THEN 'gate_failed'
            ELSE 'done'
        END AS status
    FROM folders LEFT JOIN staging_gate AS old USING (folder_date)
),
ordered AS (
    SELECT *, folder_date > min(folder_date) FILTER (status <> 'done') OVER () AS is_after_end
    FROM assessed
)
SELECT
    folder_date,
    if(is_after_end, 'not_run', status) AS status,
    if(is_after_end, 0, files_loaded) AS files_loaded,
    if(is_after_end, 0, files_skipped) AS files_skipped,
    if(is_after_end, 0, rows_loaded) AS rows_loaded,
    old_rows + if(is_after_end, 0, rows_loaded) AS staged_rows,
    if(is_after_end, NULL, failed_file) AS failed_file
FROM ordered
