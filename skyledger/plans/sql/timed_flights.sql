-- uses: single_zones, valid_clocks
-- Staged flights with their instants in the airports' single zones.
WITH zoned AS (
    SELECT
        f.*,
        coalesce(o.timezone, 'UTC') AS origin_zone,
        coalesce(d.timezone, 'UTC') AS dest_zone,
        f.flight_dt + to_minutes(dep.minutes) AS departure_wall,
        f.flight_dt + to_minutes(arr.minutes) AS arrival_wall
    FROM flights_raw AS f
    LEFT JOIN single_zones AS o ON o.iata_code = f.origin_code
    LEFT JOIN single_zones AS d ON d.iata_code = f.dest_code
    LEFT JOIN valid_clocks AS dep ON dep.hhmm = lpad(f.scheduled_dep_tm, 4, '0')
    LEFT JOIN valid_clocks AS arr ON arr.hhmm = lpad(f.scheduled_arr_tm, 4, '0')
),
leaving AS (SELECT *, timezone(origin_zone, departure_wall) AS scheduled_departure FROM zoned),
arriving AS (
    SELECT flight_raw_id, min(timezone(dest_zone, arrival_wall + to_days(n))) AS scheduled_arrival
    FROM (SELECT *, unnest([-1, 0, 1, 2]) AS n FROM leaving)
    WHERE timezone(dest_zone, arrival_wall + to_days(n)) > scheduled_departure
    GROUP BY flight_raw_id
)
SELECT
    *,
    scheduled_departure
        + to_microseconds((coalesce(dep_delay_min, 0) * 100)::BIGINT * 600000) AS departure,
    scheduled_arrival
        + to_microseconds((coalesce(arr_delay_min, 0) * 100)::BIGINT * 600000) AS arrival
FROM leaving LEFT JOIN arriving USING (flight_raw_id)
