-- uses: fact_rows
SELECT
    fact,
    carrier_flight_number,
    instant AS key_dttm,
    origin_airport_dk,
    count(*) AS fact_rows,
    count(DISTINCT carrier_code) AS carriers,
    carrier_flight_number IS NULL OR instant IS NULL OR origin_airport_dk IS NULL AS has_null,
    count(*) > 1 AS repeated
FROM fact_rows
GROUP BY fact, carrier_flight_number, instant, origin_airport_dk
HAVING has_null OR repeated
