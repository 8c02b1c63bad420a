WITH days AS (
    SELECT
        origin_code, flight_dt,
        count(*) AS flights,
        count(*) FILTER (dep_delay_min > 0) AS delayed_flights
    FROM flights_raw
    WHERE NOT cancelled
    GROUP BY ALL
),
spans AS (
    SELECT
        today.*,
        (sum(past.flights) FILTER (past.flight_dt > today.flight_dt - 7))::BIGINT AS flights_7d,
        sum(past.delayed_flights) FILTER (past.flight_dt > today.flight_dt - 7) AS delayed_7d,
        sum(past.flights)::BIGINT AS flights_28d,
        sum(past.delayed_flights) AS delayed_28d
    FROM days AS today
    JOIN days AS past
        ON past.origin_code = today.origin_code
        AND past.flight_dt BETWEEN today.flight_dt - 27 AND today.flight_dt
    GROUP BY ALL
)
SELECT
    origin_code, flight_dt, flights, delayed_flights,
    flights_7d,
    (round(10000 * delayed_7d / flights_7d) / 100)::DECIMAL(12, 2) AS delayed_pct_7d,
    flights_28d,
    (round(10000 * delayed_28d / flights_28d) / 100)::DECIMAL(12, 2) AS delayed_pct_28d
FROM spans
