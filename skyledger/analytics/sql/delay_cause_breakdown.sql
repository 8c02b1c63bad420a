WITH causes AS (
    SELECT
        *,
        unnest(['CARRIER', 'WEATHER', 'NAS', 'SECURITY', 'LATE_AIRCRAFT']) AS cause,
        unnest([
            carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min,
            late_aircraft_min
        ]) AS minutes,
        unnest(range(5)) AS place
    FROM flights_raw
    WHERE NOT cancelled
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY flight_raw_id ORDER BY place) = 1 AS is_first,
        row_number() OVER (PARTITION BY flight_raw_id ORDER BY minutes DESC, place) = 1
            AS is_largest,
        sum(minutes) OVER (PARTITION BY carrier_code, origin_code) AS all_minutes
    FROM causes
    WHERE minutes > 0
)
SELECT
    carrier_code,
    origin_code,
    cause,
    count(*) AS flights,
    sum(minutes)::DECIMAL(22, 2) AS total_minutes,
    (round(10000 * (total_minutes * 100) / (max(all_minutes) * 100)) / 100)::DECIMAL(12, 2)
        AS minutes_pct,
    count(*) FILTER (is_first) AS first_cause_flights,
    count(*) FILTER (is_largest) AS largest_cause_flights
FROM ranked
GROUP BY carrier_code, origin_code, cause
