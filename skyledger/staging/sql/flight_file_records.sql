-- uses: flight_file_values
SELECT source_file, record_no, map_from_entries(list((column_name, raw_value))) AS field
FROM flight_file_values
GROUP BY source_file, record_no
