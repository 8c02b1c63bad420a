-- uses: current_timed_flights
WITH RECURSIVE legs AS (
    SELECT
        origin_code,
        dest_code,
        timezone('UTC', departure) AS departure,
        timezone('UTC', arrival) AS arrival
    FROM current_timed_flights
    WHERE NOT cancelled AND origin_code || dest_code IS NOT NULL AND arrival > departure
),
hub AS (
    SELECT origin_code FROM legs GROUP BY origin_code ORDER BY count(*) DESC, origin_code LIMIT 1
),
visits(start_date, airport_code, arrival) AS (
    SELECT departure::DATE, dest_code, arrival
    FROM legs SEMI JOIN hub USING (origin_code)
    WHERE arrival <= departure::DATE + 2
    UNION
    SELECT start_date, dest_code, legs.arrival
    FROM visits JOIN legs ON origin_code = airport_code
    WHERE departure >= visits.arrival + INTERVAL 30 MINUTE AND legs.arrival <= start_date + 2
)
SELECT
    start_date,
    airport_code,
    (FROM hub) AS hub_code,
    timezone('UTC', min(arrival)) AS earliest_arrival
FROM visits
WHERE airport_code <> (FROM hub)
GROUP BY start_date, airport_code
