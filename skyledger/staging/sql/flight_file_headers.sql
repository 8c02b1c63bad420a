-- uses: flight_file_paths, flight_file_rows, required_flight_headers
SELECT
    source_file,
    folder_date,
    coalesce([lower(trim(name, E' \t')) FOR name IN fields], []) AS names,
    (FROM required_flight_headers) AS required
FROM flight_file_paths LEFT JOIN (FROM flight_file_rows WHERE record_no = 0) USING (source_file)
