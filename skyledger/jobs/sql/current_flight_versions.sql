SELECT
    flight_raw_id, flight_dt, carrier_code, carrier_flight_number, origin_code, dest_code,
    tail_num, dep_delay_min, cancelled, source_file,
    count(*) OVER flight AS reports,
    min(loaded_at) OVER flight AS first_loaded_at
FROM flights_raw
WINDOW flight AS (
    PARTITION BY flight_dt, carrier_code, carrier_flight_number, origin_code,
        CASE WHEN flight_dt || carrier_code || carrier_flight_number || origin_code IS NULL
            THEN flight_raw_id
        END
)
QUALIFY flight_raw_id = max(flight_raw_id) OVER flight
