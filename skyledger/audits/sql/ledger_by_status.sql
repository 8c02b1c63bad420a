SELECT
    status,
    count(*) AS log_rows_cnt,
    sum(rows_loaded)::BIGINT AS rows_loaded_sum,
    min(flight_dt) AS min_flight_dt,
    max(flight_dt) AS max_flight_dt
FROM etl_load_log
WHERE flow_name = 'stg_flights_raw'
GROUP BY ALL
