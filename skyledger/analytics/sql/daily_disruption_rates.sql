-- uses: fact_rows
SELECT
    flight_date,
    carrier_code,
    origin_airport_dk,
    count(*) FILTER (NOT cancelled) AS performed_flights,
    count(*) FILTER (NOT cancelled AND dep_delay_min > 0) AS delayed_flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    (round(10000 * cancelled_flights / count(*)) / 100)::DECIMAL(12, 2) AS cancelled_pct,
    (round(10000 * (cancelled_flights + delayed_flights) / count(*)) / 100)::DECIMAL(12, 2)
        AS disrupted_pct
FROM fact_rows
GROUP BY flight_date, carrier_code, origin_airport_dk
