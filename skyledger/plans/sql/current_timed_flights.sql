-- uses: timed_flights, current_flights
SELECT * FROM timed_flights SEMI JOIN current_flights USING (flight_raw_id)
