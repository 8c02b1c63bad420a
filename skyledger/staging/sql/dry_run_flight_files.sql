-- uses: flight_file_headers, flight_file_values
WITH assessed AS (
    SELECT
        source_file,
        folder_date,
        coalesce(max(record_no), 0) AS records,
        CASE
            WHEN bool_or(is_overlong) THEN 'extra_fields'
            WHEN NOT list_has_all(any_value(names), any_value(required)) THEN 'missing_columns'
            WHEN max(record_no) IS NULL THEN 'no_records'
            ELSE min(fault)
        END AS fault
    FROM flight_file_headers LEFT JOIN flight_file_values USING (source_file)
    GROUP BY source_file, folder_date
)
SELECT
    source_file,
    folder_date,
    records,
    if(fault IS NULL, 'checked', 'failed') AS outcome,
    fault,
    count(fault) OVER (
        PARTITION BY folder_date ORDER BY source_file
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0 AS reached
FROM assessed
