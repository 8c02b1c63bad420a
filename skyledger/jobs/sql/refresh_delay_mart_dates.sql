-- uses: flight_delays, fact_rows
SELECT *, EXISTS (
    FROM fact_rows AS f
    WHERE NOT cancelled AND loaded_at >= TIMESTAMPTZ '2026-02-01 00:00:00+00'
        AND f.flight_date IS NOT DISTINCT FROM mart.flight_date
) AS refreshed
FROM flight_delays AS mart
