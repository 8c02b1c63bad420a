-- uses: fact_rows
SELECT
    origin_country,
    dest_country,
    flight_type,
    count(*) FILTER (NOT cancelled) AS performed_flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    count(DISTINCT carrier_code) AS carriers,
    (sum(distance) FILTER (NOT cancelled))::DECIMAL(22, 2) AS miles_flown
FROM fact_rows
GROUP BY ALL
