-- uses: airport_directory_merge, dry_run_airports, zone_lookup
WITH editions AS (
    SELECT false AS is_new, airport_dk, iata_code, iso_country, airport_type FROM airports
    UNION ALL
    SELECT true, airport_dk, iata_code, iso_country, airport_type FROM airport_directory_merge
),
built AS (
    SELECT
        build.is_new,
        if(f.cancelled, 'flights_cancelled', 'flights_performed') AS fact,
        f.flight_raw_id,
        o.airport_dk AS origin_airport_dk,
        d.airport_dk AS dest_airport_dk,
        o.iso_country AS origin_country,
        d.iso_country AS dest_country,
        o.airport_type AS origin_airport_type,
        count(*) AS fact_rows
    FROM flights_raw AS f
    JOIN (VALUES (false), (true)) AS build(is_new) ON f.cancelled IS NOT NULL
    LEFT JOIN editions AS o ON o.iata_code = f.origin_code AND o.is_new = build.is_new
    LEFT JOIN editions AS d ON d.iata_code = f.dest_code AND d.is_new = build.is_new
    LEFT JOIN zone_lookup AS z ON z.iata_code = f.origin_code
    GROUP BY ALL
)
SELECT
    own.fact,
    own.flight_raw_id,
    own.origin_airport_dk,
    own.dest_airport_dk,
    CASE WHEN other.fact IS NOT NULL THEN 'changed' WHEN own.is_new THEN 'added' ELSE 'removed' END
        AS change_kind,
    own.origin_country,
    own.dest_country,
    own.origin_airport_type,
    CASE
        WHEN own.origin_country = own.dest_country THEN 'Domestic'
        WHEN own.origin_country <> own.dest_country THEN 'International'
        ELSE 'Unknown'
    END AS flight_type,
    own.fact_rows
FROM built AS own
LEFT JOIN built AS other
    ON other.is_new = (NOT own.is_new)
    AND other.flight_raw_id = own.flight_raw_id
    AND other.origin_airport_dk IS NOT DISTINCT FROM own.origin_airport_dk
    AND other.dest_airport_dk IS NOT DISTINCT FROM own.dest_airport_dk
WHERE (SELECT loadable FROM dry_run_airports) AND (
    other.fact IS NULL OR own.is_new AND (
        own.origin_country IS DISTINCT FROM other.origin_country
        OR own.dest_country IS DISTINCT FROM other.dest_country
        OR own.origin_airport_type IS DISTINCT FROM other.origin_airport_type
    )
)
