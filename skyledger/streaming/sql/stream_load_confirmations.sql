-- uses: flight_successes
WITH loads AS (
    SELECT source_file, loaded_at, count(*) AS staged_rows FROM flights_raw GROUP BY ALL
),
matched AS (
    SELECT
        loads.*,
        count(id) AS confirmations,
        min(id) AS ledger_id,
        arg_min(rows_loaded, id) AS rows_loaded
    FROM loads
    LEFT JOIN flight_successes AS s
        ON s.source_file = loads.source_file
        AND s.loaded_at BETWEEN loads.loaded_at AND loads.loaded_at + INTERVAL 5 MINUTE
    GROUP BY ALL
)
SELECT *, CASE
    WHEN confirmations = 0 THEN 'unconfirmed'
    WHEN confirmations > 1 THEN 'many_successes'
    ELSE if(rows_loaded = staged_rows, 'confirmed', 'count_mismatch')
END AS verdict
FROM matched
