-- uses: timed_flights
SELECT
    flight_raw_id,
    scheduled_departure,
    departure,
    departure + to_microseconds((taxi_out_min * 100)::BIGINT * 600000) AS wheels_off,
    arrival - to_microseconds((taxi_in_min * 100)::BIGINT * 600000) AS wheels_on,
    arrival,
    scheduled_arrival,
    ((epoch_us(scheduled_arrival) - epoch_us(scheduled_departure)) // 60000000)::INT
        AS scheduled_block_min
FROM timed_flights
WHERE NOT cancelled
