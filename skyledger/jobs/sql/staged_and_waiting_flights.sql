-- uses: stage_flight_records, flight_successes
SELECT *, false AS is_new FROM flights_raw
UNION ALL BY NAME
SELECT *, true AS is_new FROM stage_flight_records ANTI JOIN flight_successes USING (source_file)
