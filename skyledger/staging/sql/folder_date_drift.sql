-- uses: flight_file_paths, flight_file_values
SELECT
    source_file,
    folder_date,
    string_agg(DISTINCT raw_value, ',' ORDER BY raw_value) AS sample_dates,
    count(raw_value) > 0 AND count(*) FILTER (raw_value = folder_date::TEXT) = 0 AS drifts
FROM flight_file_paths
LEFT JOIN (FROM flight_file_values WHERE column_name = 'flightdate' AND record_no <= 5)
    USING (source_file)
GROUP BY source_file, folder_date
