-- One row per staged row and source column, with the value as text.
FROM (
    SELECT
        flight_raw_id,
        loaded_at,
        COLUMNS(* EXCLUDE (flight_raw_id, flight_year, flight_month, loaded_at, source_file))::TEXT
    FROM flights_raw
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (flight_raw_id, loaded_at))))
