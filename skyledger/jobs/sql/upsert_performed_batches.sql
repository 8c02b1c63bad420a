-- uses: fact_rows
SELECT
    instant AS flight_dttm_local, carrier_code, carrier_flight_number, origin_airport_dk,
    dest_airport_dk, tail_num, dep_delay_min,
    date_trunc('month', timezone('UTC', loaded_at))::DATE AS batch_month
FROM fact_rows
WHERE NOT cancelled
QUALIFY carrier_flight_number IS NULL OR instant IS NULL OR origin_airport_dk IS NULL
    OR batch_month
        = max(batch_month) OVER (PARTITION BY carrier_flight_number, instant, origin_airport_dk)
