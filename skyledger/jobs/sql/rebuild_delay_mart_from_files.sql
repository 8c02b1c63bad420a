-- uses: stage_flight_records as flights_raw, load_airports as airports
-- uses: soundly_keyed_facts as mart_rows, delay_groups
SELECT * FROM delay_groups
