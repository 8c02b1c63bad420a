-- uses: flight_file_paths, flight_successes
SELECT
    source_file,
    folder_date,
    row_number() OVER (PARTITION BY folder_date ORDER BY source_file)::INT AS load_order,
    count(id) AS failed_attempts,
    max(loaded_at) AS last_failed_at
FROM flight_file_paths
ANTI JOIN flight_successes USING (source_file)
LEFT JOIN (FROM etl_load_log WHERE flow_name = 'stg_flights_raw' AND status = 'error')
    USING (source_file)
GROUP BY source_file, folder_date
