WITH RECURSIVE links AS (
    SELECT DISTINCT
        carrier_code,
        unnest([origin_code, dest_code]) AS here,
        unnest([dest_code, origin_code]) AS there
    FROM flights_raw
    WHERE NOT cancelled AND carrier_code || origin_code || dest_code IS NOT NULL
),
reached(carrier_code, airport_code, here) AS (
    SELECT carrier_code, here, here FROM links
    UNION
    SELECT carrier_code, airport_code, there FROM reached JOIN links USING (carrier_code, here)
)
SELECT carrier_code, airport_code, min(here) AS component, count(*) AS component_size
FROM reached
GROUP BY ALL
