-- uses: fact_rows
WITH first_run AS (
    SELECT *, 1 AS run_no
    FROM fact_rows
    WHERE NOT cancelled AND loaded_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'
),
second_run AS (
    SELECT *, 2 AS run_no
    FROM fact_rows
    WHERE NOT cancelled AND flight_dt > (SELECT max(flight_date) FROM first_run)
)
SELECT
    instant AS flight_dttm_local, carrier_code, carrier_flight_number, origin_airport_dk,
    dest_airport_dk, tail_num, flight_type, dep_delay_min, delay_reasons_code, run_no
FROM (
    FROM first_run ANTI JOIN second_run USING (carrier_flight_number, instant, origin_airport_dk)
    UNION ALL BY NAME FROM second_run
)
