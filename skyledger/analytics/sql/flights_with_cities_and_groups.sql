WITH cities AS (
    SELECT iata_code, arg_min_null(municipality, airport_dk) AS city FROM airports GROUP BY ALL
)
SELECT
    flight_raw_id,
    o.city AS origin_city_name,
    d.city AS dest_city_name,
    if(dep_delay_min IS NULL, NULL, least(greatest(floor(dep_delay_min / 15), -2), 12))::INT
        AS dep_delay_group_num,
    if(arr_delay_min IS NULL, NULL, least(greatest(floor(arr_delay_min / 15), -2), 12))::INT
        AS arr_delay_group_num,
    if(distance IS NULL, NULL, least(greatest(floor(distance / 250) + 1, 1), 11))::INT
        AS distance_group_num,
    1 AS flights_cnt
FROM flights_raw
LEFT JOIN cities AS o ON o.iata_code = origin_code
LEFT JOIN cities AS d ON d.iata_code = dest_code
