WITH routes AS (
    SELECT
        origin_code, dest_code, carrier_code,
        count(*) AS flights,
        list(arr_delay_min ORDER BY arr_delay_min) AS delays
    FROM flights_raw
    WHERE NOT cancelled AND arr_delay_min IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (delays),
    delays[(50 * flights + 99) // 100] AS p50_min,
    delays[(90 * flights + 99) // 100] AS p90_min,
    delays[(99 * flights + 99) // 100] AS p99_min,
    delays[flights] AS max_min
FROM routes
