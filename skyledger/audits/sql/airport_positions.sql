-- Each airport's point on the unit sphere; null unless both coordinates are in range.
SELECT
    airport_dk,
    iata_code,
    CASE WHEN abs(latitude_deg) <= 90 AND abs(longitude_deg) <= 180 THEN [
        cos(radians(latitude_deg)) * cos(radians(longitude_deg)),
        cos(radians(latitude_deg)) * sin(radians(longitude_deg)),
        sin(radians(latitude_deg))
    ] END AS point
FROM airports
