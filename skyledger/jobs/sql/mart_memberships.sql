-- uses: fact_rows
-- The fact rows, each with its mart and its group there.
SELECT
    *,
    if(cancelled, 'flight_cancellations', 'flight_delays') AS mart,
    (
        flight_date, flight_hour, carrier_code, origin_airport_dk,
        if(cancelled, cancellation_code, flight_range)
    ) AS mart_group
FROM fact_rows
