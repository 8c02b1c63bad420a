-- uses: airport_file_records, dry_run_airports
SELECT
    record_no AS airport_dk,
    try_cast(field['id'] AS BIGINT) AS airport_id,
    field['ident'] AS ident,
    field['type'] AS airport_type,
    field['name'] AS airport_name,
    try_cast(field['latitude_deg'] AS DECIMAL(12, 8)) AS latitude_deg,
    try_cast(field['longitude_deg'] AS DECIMAL(12, 8)) AS longitude_deg,
    try_cast(field['elevation_ft'] AS INT) AS elevation_ft,
    field['continent'] AS continent,
    field['iso_country'] AS iso_country,
    field['iso_region'] AS iso_region,
    field['municipality'] AS municipality,
    field['scheduled_service'] AS scheduled_service,
    field['icao_code'] AS icao_code,
    field['iata_code'] AS iata_code,
    field['gps_code'] AS gps_code,
    field['local_code'] AS local_code,
    field['home_link'] AS home_link,
    field['wikipedia_link'] AS wikipedia_link,
    field['keywords'] AS keywords,
    NULL::TEXT AS timezone
FROM airport_file_records
WHERE (SELECT loadable FROM dry_run_airports)
