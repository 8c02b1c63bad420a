-- uses: stage_flight_records, flight_successes
WITH files AS (
    SELECT
        source_file,
        count(*) AS records,
        sum(distance) AS miles,
        row_number() OVER (ORDER BY source_file) <= count(*) OVER () // 2 AS in_first_half
    FROM stage_flight_records ANTI JOIN flight_successes USING (source_file)
    GROUP BY source_file
)
SELECT
    source_file,
    if(in_first_half, 1, 2) AS attempt,
    if(in_first_half, records, 0) AS visible_rows_at_stop,
    records AS staged_rows,
    records AS rows_loaded,
    1::BIGINT AS success_rows,
    miles::DECIMAL(22, 2) AS total_distance
FROM files
