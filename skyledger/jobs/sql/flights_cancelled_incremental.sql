-- uses: fact_rows
WITH RECURSIVE runs AS (
    SELECT run_month, row_number() OVER (ORDER BY run_month) AS run_no
    FROM (
        SELECT DISTINCT date_trunc('month', timezone('UTC', loaded_at))::DATE AS run_month
        FROM flights_raw
    )
),
seen AS (
    SELECT *
    FROM fact_rows JOIN runs ON date_trunc('month', timezone('UTC', loaded_at))::DATE <= run_month
    WHERE cancelled
),
marks(run_no, mark) AS (
    SELECT 1::BIGINT, NULL::DATE
    UNION ALL
    SELECT m.run_no + 1, greatest(m.mark, (
        SELECT max(flight_date) FROM seen
        WHERE seen.run_no = m.run_no AND (m.run_no = 1 OR flight_dt > m.mark)
    ))
    FROM marks AS m SEMI JOIN runs USING (run_no)
),
batches AS (SELECT * FROM seen JOIN marks USING (run_no) WHERE run_no = 1 OR flight_dt > mark)
SELECT
    instant AS sched_dttm_local, carrier_code, carrier_flight_number, origin_airport_dk,
    dest_airport_dk, tail_num, flight_type, cancellation_code, run_month
FROM batches
QUALIFY carrier_flight_number IS NULL OR instant IS NULL OR origin_airport_dk IS NULL
    OR run_no = max(run_no) OVER (PARTITION BY carrier_flight_number, instant, origin_airport_dk)
