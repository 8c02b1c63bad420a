WITH claimed AS (
    SELECT *, CASE WHEN status = 'success' AND source_file IS NOT NULL
        THEN nullif(min(id) OVER (PARTITION BY flow_name, source_file, status), id)
    END AS conflicts_with
    FROM etl_load_log
)
SELECT id, flow_name, source_file, status, conflicts_with IS NULL AS accepted, conflicts_with
FROM claimed
