-- uses: airport_file_rows, airport_file_records
WITH profile AS (
    SELECT
        coalesce((SELECT fields FROM airport_file_rows WHERE record_no = 0), []) AS names,
        count(*) AS records,
        count(field['iata_code']) AS records_with_iata,
        count(*) FILTER (is_bad) AS bad_records
    FROM airport_file_records
)
SELECT
    len(names)::INT AS header_columns,
    list_aggregate([
        name FOR name IN [
            'id', 'ident', 'type', 'name', 'latitude_deg', 'longitude_deg', 'elevation_ft',
            'continent', 'iso_country', 'iso_region', 'municipality', 'scheduled_service',
            'icao_code', 'iata_code', 'gps_code', 'local_code', 'home_link', 'wikipedia_link',
            'keywords'
        ] IF NOT list_contains(names, name)
    ], 'string_agg', ',') AS missing_columns,
    list_contains(names, 'timezone') AS has_timezone,
    records,
    records_with_iata,
    bad_records,
    missing_columns IS NULL AND bad_records = 0 AS loadable
FROM profile
