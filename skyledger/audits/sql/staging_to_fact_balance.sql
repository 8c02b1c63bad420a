-- uses: fact_rows
SELECT
    f.flight_dt,
    count(DISTINCT flight_raw_id) AS staged_rows,
    count(*) FILTER (f.cancelled IS NULL) AS unflagged_rows,
    count(*) FILTER (NOT f.cancelled) AS performed_rows,
    count(*) FILTER (f.cancelled) AS cancelled_rows,
    count(*) - staged_rows AS multiplied_rows
FROM flights_raw AS f LEFT JOIN fact_rows USING (flight_raw_id)
GROUP BY f.flight_dt
