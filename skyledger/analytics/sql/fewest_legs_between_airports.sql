WITH RECURSIVE routes AS (
    SELECT DISTINCT origin_code, dest_code
    FROM flights_raw
    WHERE NOT cancelled AND origin_code <> dest_code
),
ways(origin_code, dest_code, legs, first_stop) USING KEY (origin_code, dest_code) AS (
    SELECT origin_code, dest_code, 1, dest_code FROM routes
    UNION ALL
    SELECT ways.origin_code, routes.dest_code, min(legs) + 1, min(first_stop)
    FROM ways JOIN routes ON routes.origin_code = ways.dest_code
    WHERE ways.origin_code <> routes.dest_code AND NOT EXISTS (
        FROM recurring.ways AS known
        WHERE known.origin_code = ways.origin_code AND known.dest_code = routes.dest_code
    )
    GROUP BY ways.origin_code, routes.dest_code
)
SELECT * FROM ways
