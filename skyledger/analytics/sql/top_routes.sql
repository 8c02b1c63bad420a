SELECT
    origin_code,
    o.airport_name AS origin_airport_name,
    dest_code,
    d.airport_name AS dest_airport_name,
    count(*) AS flights_cnt
FROM flights_raw
LEFT JOIN airports AS o ON o.iata_code = origin_code
LEFT JOIN airports AS d ON d.iata_code = dest_code
GROUP BY ALL
ORDER BY flights_cnt DESC, origin_code, dest_code, origin_airport_name, dest_airport_name
LIMIT 10
