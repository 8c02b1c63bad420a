-- uses: load_airports, dry_run_airports
WITH edition AS (
    SELECT
        airport_dk AS record_no,
        airport_id,
        struct_pack(airport_type, airport_name, iso_country, municipality, iata_code) AS new
    FROM load_airports
    WHERE airport_id IS NOT NULL
    QUALIFY airport_dk = max(airport_dk) OVER (PARTITION BY airport_id)
),
staged AS (
    SELECT
        airport_dk,
        airport_id,
        struct_pack(airport_type, airport_name, iso_country, municipality, iata_code) AS old
    FROM airports
)
SELECT
    coalesce(
        airport_dk,
        (SELECT coalesce(max(airport_dk), 0) FROM airports)
            + row_number() OVER (PARTITION BY airport_dk ORDER BY record_no)
    ) AS airport_dk,
    airport_id,
    unnest(coalesce(new, old)),
    CASE
        WHEN airport_dk IS NULL THEN 'added'
        WHEN record_no IS NULL THEN 'retired'
        ELSE if(new IS DISTINCT FROM old, 'changed', 'unchanged')
    END AS change_kind
FROM staged FULL JOIN edition USING (airport_id)
WHERE (SELECT loadable FROM dry_run_airports)
