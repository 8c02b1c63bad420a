-- uses: flight_successes
WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS successes
    FROM flight_successes
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY loaded_at DESC, id DESC) = 1
),
files AS (SELECT source_file, count(*) AS staged FROM flights_raw GROUP BY source_file)
SELECT
    source_file,
    coalesce(staged, 0) AS staged_rows,
    coalesce(successes, 0) AS success_rows,
    id AS ledger_id,
    rows_loaded,
    CASE
        WHEN staged IS NULL THEN 'ledger_only'
        WHEN successes IS NULL THEN 'no_success'
        WHEN successes > 1 THEN 'many_successes'
        WHEN rows_loaded <> staged THEN 'count_mismatch'
        WHEN error_message IS NOT NULL THEN 'error_message'
        ELSE 'ok'
    END AS verdict
FROM files FULL JOIN newest USING (source_file)
