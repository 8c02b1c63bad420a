-- The delay mart of the relation mart_rows, which the using statement supplies.
SELECT
    flight_date, flight_hour, flight_day_of_week, carrier_code, origin_airport_dk,
    origin_airport_type, flight_range,
    count(*) AS total_flights,
    count(*) FILTER (dep_delay_min > 0) AS total_delayed_flights,
    (round(avg(dep_delay_min * 100)) / 100)::DECIMAL(12, 2) AS avg_delay_mins,
    (round(10000 * total_delayed_flights / total_flights) / 100)::DECIMAL(12, 2) AS delayed_pct,
    (round(avg(if(carrier_delay_min > 0, carrier_delay_min, NULL) * 100)) / 100)::DECIMAL(12, 2)
        AS avg_carrier_delay_min,
    (round(avg(if(weather_delay_min > 0, weather_delay_min, NULL) * 100)) / 100)::DECIMAL(12, 2)
        AS avg_weather_delay_min,
    (round(avg(if(nas_delay_min > 0, nas_delay_min, NULL) * 100)) / 100)::DECIMAL(12, 2)
        AS avg_nas_delay_min,
    (round(avg(if(security_delay_min > 0, security_delay_min, NULL) * 100)) / 100)::DECIMAL(12, 2)
        AS avg_security_delay_min,
    (round(avg(if(late_aircraft_min > 0, late_aircraft_min, NULL) * 100)) / 100)::DECIMAL(12, 2)
        AS avg_late_aircraft_min
FROM mart_rows
WHERE NOT cancelled
GROUP BY
    flight_date, flight_hour, flight_day_of_week, carrier_code, origin_airport_dk,
    origin_airport_type, flight_range
