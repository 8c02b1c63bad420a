-- uses: valid_clocks, staged_values
WITH bad_clocks AS (
    SELECT flight_raw_id
    FROM staged_values
    WHERE ends_with(column_name, '_tm')
        AND lpad(value, 4, '0') NOT IN (SELECT hhmm FROM valid_clocks)
),
assessed AS (
    SELECT
        flight_raw_id,
        source_file,
        flight_raw_id IN (FROM bad_clocks) AS bad_clock,
        least(
            distance, dep_delay_min, arr_delay_min, taxi_out_min, taxi_in_min, carrier_delay_min,
            weather_delay_min, nas_delay_min, security_delay_min, late_aircraft_min
        ) < 0 AS negative_amount,
        dep_delay_min > 0 AND (planned.minutes + dep_delay_min) % 1440 <> actual.minutes % 1440
            AS delay_mismatch,
        list_sum([
            carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min,
            late_aircraft_min
        ]) <> arr_delay_min AS cause_mismatch,
        cancelled AND cancellation_code IS NULL OR NOT cancelled AND cancellation_code IS NOT NULL
            AS code_mismatch,
        origin_code = dest_code AS same_airport,
        cancelled IS NULL AS no_flag
    FROM flights_raw
    LEFT JOIN valid_clocks AS planned ON planned.hhmm = lpad(scheduled_dep_tm, 4, '0')
    LEFT JOIN valid_clocks AS actual ON actual.hhmm = lpad(actual_dep_tm, 4, '0')
)
SELECT flight_raw_id, rule_name, source_file
FROM assessed UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (flight_raw_id, source_file))))
WHERE is_broken
