-- uses: fact_rows
SELECT *
FROM fact_rows
WHERE carrier_flight_number IS NOT NULL AND instant IS NOT NULL AND origin_airport_dk IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY fact, carrier_flight_number, instant, origin_airport_dk) = 1
