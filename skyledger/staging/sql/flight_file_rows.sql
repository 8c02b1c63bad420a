-- uses: flight_file_paths
-- The unquoted fields of every non-empty line. The header is record 0.
SELECT
    source_file,
    row_number() OVER (PARTITION BY source_file ORDER BY line_no) - 1 AS record_no,
    [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(
            ',' || ltrim(line_text, chr(65279)), ',("(?:[^"]|"")*"|[^,]*)', 1
        )
    ] AS fields
FROM landing_lines SEMI JOIN flight_file_paths USING (source_file)
WHERE line_text <> ''
