-- uses: current_timed_flights
WITH legs AS (
    SELECT
        *,
        row_number() OVER rotation AS leg_no,
        coalesce(
            late_aircraft_min > 0 AND lag(arr_delay_min) OVER rotation > 0
                AND lag(dest_code) OVER rotation = origin_code,
            false
        ) AS inherits
    FROM current_timed_flights
    WHERE NOT cancelled AND tail_num IS NOT NULL AND scheduled_departure IS NOT NULL
    WINDOW rotation AS (PARTITION BY tail_num ORDER BY scheduled_departure, flight_raw_id)
),
chained AS (
    SELECT *, count(*) FILTER (NOT inherits) OVER (PARTITION BY tail_num ORDER BY leg_no) AS chain
    FROM legs
)
SELECT
    first(flight_raw_id ORDER BY leg_no) AS root_raw_id,
    tail_num,
    first(origin_code ORDER BY leg_no) AS root_origin_code,
    first(arr_delay_min ORDER BY leg_no) AS root_arr_delay_min,
    count(*) - 1 AS knock_on_flights,
    (sum(late_aircraft_min) FILTER (inherits))::DECIMAL(22, 2) AS knock_on_minutes,
    last(flight_raw_id ORDER BY leg_no) AS last_raw_id
FROM chained
GROUP BY tail_num, chain
HAVING count(*) > 1
