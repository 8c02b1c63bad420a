-- uses: current_flight_versions
SELECT
    flight_raw_id, f.flight_dt, f.carrier_code, f.carrier_flight_number, f.origin_code,
    f.dest_code, f.cancellation_code, reports
FROM flights_raw AS f JOIN current_flight_versions USING (flight_raw_id)
WHERE f.cancelled
