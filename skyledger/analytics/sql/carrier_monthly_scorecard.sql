WITH months AS (
    SELECT
        date_trunc('month', flight_dt)::DATE AS month_start,
        carrier_code,
        count(*) AS flights,
        (round(avg(if(cancelled, 100, 0) * 100)) / 100)::DECIMAL(12, 2) AS cancelled_pct,
        (round(avg(if(cancelled, NULL, if(dep_delay_min > 0, 100, 0)) * 100)) / 100)::DECIMAL(12, 2)
            AS delayed_pct,
        (round(avg(if(cancelled, NULL, dep_delay_min) * 100)) / 100)::DECIMAL(12, 2)
            AS avg_delay_mins
    FROM flights_raw
    WHERE flight_dt IS NOT NULL AND carrier_code IS NOT NULL AND cancelled IS NOT NULL
    GROUP BY ALL
)
SELECT
    m.*,
    CASE WHEN m.delayed_pct IS NOT NULL THEN 1 + (
        SELECT count(*) FROM months AS other
        WHERE other.month_start = m.month_start AND other.delayed_pct < m.delayed_pct
    ) END::INT AS punctuality_rank,
    (m.delayed_pct - earlier.delayed_pct)::DECIMAL(12, 2) AS delayed_pct_change
FROM months AS m
LEFT JOIN months AS earlier
    ON earlier.carrier_code = m.carrier_code
    AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
