WITH history AS (
    SELECT
        *,
        row_number() OVER file AS place,
        count(*) FILTER (status = 'success') OVER file AS successes_so_far
    FROM etl_load_log
    WHERE source_file IS NOT NULL
    WINDOW file AS (PARTITION BY flow_name, source_file ORDER BY loaded_at, id)
)
SELECT
    flow_name,
    source_file,
    count(*) FILTER (status = 'error') AS errors,
    count(*) FILTER (status = 'error' AND successes_so_far = 0) AS errors_before_success,
    min(loaded_at) FILTER (status = 'error') AS first_error_at,
    min(loaded_at) FILTER (status = 'success') AS succeeded_at,
    arg_max_null(error_message, place) FILTER (status = 'error') AS last_error_message,
    CASE
        WHEN succeeded_at IS NULL THEN 'unresolved'
        ELSE if(errors > errors_before_success, 'failed_after_success', 'recovered')
    END AS load_state
FROM history
GROUP BY flow_name, source_file
HAVING errors > 0
