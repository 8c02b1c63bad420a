-- uses: current_timed_flights
SELECT
    flight_raw_id,
    lag(flight_raw_id) OVER rotation AS previous_raw_id,
    tail_num,
    origin_code,
    ((epoch_us(scheduled_departure) - epoch_us(lag(scheduled_arrival) OVER rotation)) / 6e7)
        ::DECIMAL(12, 2) AS scheduled_ground_min,
    ((epoch_us(departure) - epoch_us(lag(arrival) OVER rotation)) / 6e7)::DECIMAL(12, 2)
        AS ground_min,
    coalesce(lag(dest_code) OVER rotation = origin_code, false) AS connected
FROM current_timed_flights
WHERE NOT cancelled AND tail_num IS NOT NULL AND arrival IS NOT NULL
WINDOW rotation AS (PARTITION BY tail_num ORDER BY scheduled_departure, flight_raw_id)
QUALIFY previous_raw_id IS NOT NULL
