-- uses: fact_rows
SELECT
    grouping(carrier_code, origin_airport_type, flight_range, flight_day_of_week)::INT AS totalled,
    carrier_code, origin_airport_type, flight_range, flight_day_of_week,
    count(*) AS total_flights,
    count(*) FILTER (dep_delay_min > 0) AS total_delayed_flights,
    (round(10000 * total_delayed_flights / total_flights) / 100)::DECIMAL(12, 2) AS delayed_pct,
    (round(avg(dep_delay_min * 100)) / 100)::DECIMAL(12, 2) AS avg_delay_mins
FROM fact_rows
WHERE NOT cancelled
GROUP BY CUBE (carrier_code, origin_airport_type, flight_range, flight_day_of_week)
HAVING count(*) > 0
