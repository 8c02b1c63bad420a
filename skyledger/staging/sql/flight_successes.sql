SELECT *
FROM etl_load_log
WHERE flow_name = 'stg_flights_raw' AND status = 'success' AND source_file IS NOT NULL
