-- uses: airport_positions, single_zones
WITH zoned AS (SELECT * FROM airport_positions LEFT JOIN single_zones USING (iata_code)),
matched AS (
    SELECT airport_dk, iata_code, point, (
        SELECT arg_min(
            donor.airport_dk, (round(list_distance(donor.point, a.point), 12), donor.airport_dk)
        )
        FROM zoned AS donor
        WHERE donor.timezone IS NOT NULL AND donor.point IS NOT NULL AND a.point IS NOT NULL
    ) AS donor_airport_dk
    FROM zoned AS a
    WHERE timezone IS NULL
)
SELECT
    a.airport_dk,
    a.iata_code,
    donor.timezone,
    donor_airport_dk,
    2 * 3958.8 * asin(list_distance(donor.point, a.point) / 2) AS donor_miles
FROM matched AS a LEFT JOIN zoned AS donor ON donor.airport_dk = donor_airport_dk
