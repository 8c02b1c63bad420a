-- uses: zone_lookup
SELECT *
FROM (
    SELECT
        code AS airport_code,
        (SELECT count(*) FROM flights_raw WHERE origin_code = code) AS departures,
        (SELECT count(*) FROM flights_raw WHERE dest_code = code) AS arrivals,
        (SELECT count(*) FROM airports WHERE iata_code = code) AS airport_rows,
        (SELECT count(*) FROM zone_lookup WHERE iata_code = code) AS zone_rows,
        (SELECT count(DISTINCT timezone) FROM zone_lookup WHERE iata_code = code AND is_known)
            AS known_zones
    FROM (SELECT origin_code AS code FROM flights_raw UNION SELECT dest_code FROM flights_raw)
    WHERE code IS NOT NULL
)
WHERE [airport_rows, zone_rows, known_zones] <> [1, 1, 1]
