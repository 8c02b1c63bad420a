-- uses: fact_rows
WITH RECURSIVE arrivals AS (
    SELECT
        any_value(timezone('UTC', loaded_at)::DATE) AS run_date,
        any_value(flight_dt) AS flight_dt,
        max(flight_date) AS reach,
        dense_rank() OVER (ORDER BY run_date) AS run_no
    FROM fact_rows
    WHERE NOT cancelled
    GROUP BY flight_raw_id
),
marks(run_no, mark) AS (
    SELECT 1::BIGINT, NULL::DATE
    UNION ALL
    SELECT run_no + 1, greatest(mark, max(reach) FILTER (run_no = 1 OR flight_dt > mark))
    FROM marks JOIN arrivals USING (run_no)
    GROUP BY run_no, mark
)
SELECT
    run_date,
    earlier.mark AS mark_before,
    count(*) AS arrived_rows,
    count(*) FILTER (a.run_no = 1 OR flight_dt > earlier.mark) AS taken_rows,
    arrived_rows - taken_rows AS lost_rows,
    later.mark AS mark_after
FROM arrivals AS a
JOIN marks AS earlier ON earlier.run_no = a.run_no
JOIN marks AS later ON later.run_no = a.run_no + 1
GROUP BY run_date, earlier.mark, later.mark
