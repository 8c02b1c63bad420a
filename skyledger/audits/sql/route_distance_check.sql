-- uses: airport_positions
WITH firsts AS (
    SELECT iata_code, arg_min_null(point, airport_dk) AS point FROM airport_positions GROUP BY ALL
),
routes AS (
    SELECT origin_code, dest_code, distance, count(*) AS flights
    FROM flights_raw
    WHERE origin_code IS NOT NULL AND dest_code IS NOT NULL AND distance IS NOT NULL
    GROUP BY ALL
)
SELECT
    routes.*,
    2 * 3958.8 * asin(list_distance(o.point, d.point) / 2) AS great_circle_miles,
    abs(distance - great_circle_miles) > 10 AS suspect
FROM routes
LEFT JOIN firsts AS o ON o.iata_code = origin_code
LEFT JOIN firsts AS d ON d.iata_code = dest_code
