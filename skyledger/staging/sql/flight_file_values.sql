-- uses: flight_file_rows, flight_file_headers
-- One row per record and required field, with its text and what is wrong with it.
WITH cells AS (
    SELECT *, unnest(required) AS column_name
    FROM flight_file_rows JOIN flight_file_headers USING (source_file)
    WHERE record_no > 0
),
bound AS (
    SELECT
        source_file,
        record_no,
        column_name,
        len(fields) > len(names) AS is_overlong,
        nullif(fields[len(names) + 1 - list_position(list_reverse(names), column_name)], '')
            AS raw_value
    FROM cells
)
SELECT
    *,
    CASE
        WHEN column_name = 'flightdate' THEN if(
            regexp_full_match(raw_value, '\d{4}-\d\d?-\d\d?')
                AND try_cast(raw_value AS DATE) IS NOT NULL,
            NULL, 'bad_date'
        )
        WHEN raw_value IS NULL
            OR NOT regexp_matches(column_name, 'distance|delay|taxi|cancelled') THEN NULL
        WHEN NOT regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            OR column_name <> 'cancelled' AND try_cast(raw_value AS DECIMAL(12, 2)) IS NULL
            THEN 'bad_number'
    END AS fault
FROM bound
