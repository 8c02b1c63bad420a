SELECT *
FROM flights_raw
QUALIFY flight_dt IS NULL OR carrier_code IS NULL OR carrier_flight_number IS NULL
    OR origin_code IS NULL
    OR flight_raw_id = max(flight_raw_id) OVER (
        PARTITION BY flight_dt, carrier_code, carrier_flight_number, origin_code
    )
