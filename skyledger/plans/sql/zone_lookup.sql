-- The zone file's records, with its marks for "no value" as nulls.
WITH marks AS (
    SELECT unnest([
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ])
)
SELECT
    CASE WHEN iata_code NOT IN (FROM marks) THEN iata_code END AS iata_code,
    CASE WHEN timezone NOT IN (FROM marks) THEN timezone END AS timezone,
    timezone IN (
        SELECT name FROM pg_timezone_names() WHERE contains(name, '/') OR name = 'UTC'
    ) AS is_known
FROM timezone_rows
