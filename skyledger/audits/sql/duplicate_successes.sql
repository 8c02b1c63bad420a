SELECT flow_name, source_file, count(*) AS success_rows_cnt
FROM etl_load_log
WHERE flow_name = 'stg_flights_raw' AND status = 'success'
GROUP BY ALL
HAVING success_rows_cnt > 1
