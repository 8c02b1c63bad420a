SELECT role, airport_code, count(*) AS flights
FROM (
    SELECT 'origin' AS role, origin_code AS airport_code FROM flights_raw
    UNION ALL SELECT 'dest', dest_code FROM flights_raw
)
ANTI JOIN airports ON airport_code = iata_code
WHERE airport_code IS NOT NULL
GROUP BY ALL
