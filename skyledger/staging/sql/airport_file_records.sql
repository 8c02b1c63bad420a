-- uses: airport_file_rows
WITH cells AS (
    SELECT record_no, name, arg_max_null(fields[place], place) AS value
    FROM (
        SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place
        FROM (SELECT *, first(fields) OVER (ORDER BY record_no) AS names FROM airport_file_rows)
    )
    WHERE record_no > 0 AND name IS NOT NULL
    GROUP BY record_no, name
)
SELECT
    record_no,
    map_from_entries(list((name, value))) AS field,
    bool_or(value IS NOT NULL AND CASE
        WHEN name IN ('id', 'elevation_ft') AND NOT regexp_full_match(value, ' *[+-]?\d+ *')
            THEN true
        WHEN name = 'id' THEN try_cast(value AS BIGINT) IS NULL
        WHEN name = 'elevation_ft' THEN try_cast(value AS INT) IS NULL
        WHEN name IN ('latitude_deg', 'longitude_deg')
            THEN NOT regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                OR try_cast(value AS DECIMAL(12, 8)) IS NULL
        ELSE false
    END) AS is_bad
FROM cells
GROUP BY record_no
