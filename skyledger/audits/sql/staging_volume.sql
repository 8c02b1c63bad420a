SELECT
    count(DISTINCT source_file) AS source_files_cnt,
    count(*) AS rows_cnt,
    min(flight_dt) AS min_flight_dt,
    max(flight_dt) AS max_flight_dt,
    count(*) - count(flight_dt) AS rows_without_flight_dt,
    count(*) - count(source_file) AS rows_without_source_file
FROM flights_raw
