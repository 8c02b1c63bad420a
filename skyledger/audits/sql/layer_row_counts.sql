-- uses: flights_performed, flights_cancelled, flight_delays, flight_cancellations
FROM (
    VALUES
        ('stg.flights_raw', (SELECT count(*) FROM flights_raw)),
        ('stg.airports', (SELECT count(*) FROM airports)),
        ('dds.airports_timezones', (SELECT count(*) FROM timezone_rows)),
        ('dds.flights_performed', (SELECT count(*) FROM flights_performed)),
        ('dds.flights_cancelled', (SELECT count(*) FROM flights_cancelled)),
        ('dm.flight_delays', (SELECT count(*) FROM flight_delays)),
        ('dm.flight_cancellations', (SELECT count(*) FROM flight_cancellations))
) AS sizes(table_name, rows_cnt)
