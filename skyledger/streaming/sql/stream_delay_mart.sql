-- uses: flight_delays
SELECT * FROM flight_delays
