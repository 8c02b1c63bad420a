-- uses: timed_flights
WITH placed AS (
    SELECT *, floor(epoch(scheduled_departure) / 3600) - unnest([0, 1, 2]) AS first_hour
    FROM timed_flights
    WHERE cancelled IS NOT NULL AND origin_code IS NOT NULL AND scheduled_departure IS NOT NULL
)
SELECT
    origin_code,
    to_timestamp(first_hour * 3600) AS period_start,
    to_timestamp((first_hour + 3) * 3600) AS period_end,
    count(*) AS flights,
    count(*) FILTER (cancelled) AS cancelled_flights,
    cancelled_flights >= greatest(3, flights / 5) AS alert
FROM placed
GROUP BY origin_code, first_hour
HAVING cancelled_flights > 0
