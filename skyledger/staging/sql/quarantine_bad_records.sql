-- uses: flight_file_headers, flight_file_values
SELECT DISTINCT
    source_file,
    record_no,
    if(is_overlong, NULL, v.column_name) AS column_name,
    if(is_overlong, 'extra_fields', v.fault) AS fault,
    if(is_overlong, NULL, v.raw_value) AS raw_value
FROM flight_file_values AS v JOIN flight_file_headers USING (source_file)
WHERE list_has_all(names, required) AND (is_overlong OR v.fault IS NOT NULL)
