-- uses: staged_values
WITH reports AS (
    SELECT
        flight_raw_id,
        lag(flight_raw_id) OVER flight AS previous_raw_id,
        (row_number() OVER flight)::INT AS report_no,
        (timezone('UTC', loaded_at)::DATE - timezone('UTC', lag(loaded_at) OVER flight)::DATE)::INT
            AS days_later,
        source_file = lag(source_file) OVER flight AS same_file
    FROM flights_raw
    WHERE flight_dt || carrier_code || carrier_flight_number || origin_code IS NOT NULL
    WINDOW flight AS (
        PARTITION BY flight_dt, carrier_code, carrier_flight_number, origin_code
        ORDER BY flight_raw_id
    )
),
compared AS (
    SELECT
        reports.*,
        string_agg(new.column_name, ',' ORDER BY new.column_name)
            FILTER (new.value IS DISTINCT FROM old.value) AS changed_columns
    FROM reports
    JOIN staged_values AS new ON new.flight_raw_id = reports.flight_raw_id
    JOIN staged_values AS old
        ON old.flight_raw_id = previous_raw_id AND old.column_name = new.column_name
    GROUP BY ALL
)
SELECT
    flight_raw_id, previous_raw_id, report_no,
    if(changed_columns IS NULL, 'repeat', 'correction') AS kind,
    changed_columns, days_later, same_file
FROM compared
