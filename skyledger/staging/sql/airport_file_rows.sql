-- The unquoted fields of every non-empty line. The header is record 0.
SELECT
    row_number() OVER (ORDER BY line_no) - 1 AS record_no,
    [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(
            ',' || ltrim(line_text, chr(65279)), ',("(?:[^"]|"")*"|[^,]*)', 1
        )
    ] AS fields
FROM airport_lines
WHERE line_text <> ''
