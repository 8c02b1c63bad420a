-- uses: timed_flights
SELECT
    timezone(origin_zone, departure)::DATE AS local_date,
    hour(timezone(origin_zone, departure))::INT AS local_hour,
    dayofweek(timezone(origin_zone, departure))::INT AS local_day_of_week,
    carrier_code,
    origin_code,
    count(*) AS total_flights,
    count(*) FILTER (dep_delay_min > 0) AS total_delayed_flights,
    (round(10000 * total_delayed_flights / total_flights) / 100)::DECIMAL(12, 2) AS delayed_pct,
    (round(avg(dep_delay_min * 100)) / 100)::DECIMAL(12, 2) AS avg_delay_mins
FROM timed_flights
WHERE NOT cancelled
GROUP BY local_date, local_hour, local_day_of_week, carrier_code, origin_code
