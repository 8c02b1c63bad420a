-- uses: zone_lookup, valid_clocks
-- The rows of both facts, with the staged columns they come from. The instant of a performed
-- flight includes its delay.
WITH matched AS (
    SELECT
        f.*,
        o.airport_dk AS origin_airport_dk,
        d.airport_dk AS dest_airport_dk,
        o.iso_country AS origin_country,
        d.iso_country AS dest_country,
        o.airport_type AS origin_airport_type,
        timezone(
            CASE WHEN z.timezone IS NULL THEN 'UTC' WHEN z.is_known THEN z.timezone END,
            f.flight_dt + to_minutes(clock.minutes)
        ) + to_microseconds(
            (if(f.cancelled, 0, coalesce(f.dep_delay_min, 0)) * 100)::BIGINT * 600000
        ) AS instant
    FROM flights_raw AS f
    LEFT JOIN airports AS o ON o.iata_code = f.origin_code
    LEFT JOIN airports AS d ON d.iata_code = f.dest_code
    LEFT JOIN zone_lookup AS z ON z.iata_code = f.origin_code
    LEFT JOIN valid_clocks AS clock ON clock.hhmm = lpad(f.scheduled_dep_tm, 4, '0')
    WHERE f.cancelled IS NOT NULL
)
SELECT
    *,
    if(cancelled, 'flights_cancelled', 'flights_performed') AS fact,
    timezone('UTC', instant)::DATE AS flight_date,
    hour(timezone('UTC', instant))::INT AS flight_hour,
    dayofweek(timezone('UTC', instant))::INT AS flight_day_of_week,
    CASE WHEN distance < 500 THEN 'short' WHEN distance < 1500 THEN 'medium' ELSE 'long' END
        AS flight_range,
    CASE
        WHEN origin_country = dest_country THEN 'Domestic'
        WHEN origin_country <> dest_country THEN 'International'
        ELSE 'Unknown'
    END AS flight_type,
    CASE
        WHEN carrier_delay_min > 0 THEN 'CARRIER'
        WHEN weather_delay_min > 0 THEN 'WEATHER'
        WHEN nas_delay_min > 0 THEN 'NAS'
        WHEN security_delay_min > 0 THEN 'SECURITY'
        WHEN late_aircraft_min > 0 THEN 'LATE_AIRCRAFT'
        WHEN dep_delay_min > 0 AND least(
            0, carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min,
            late_aircraft_min
        ) = 0 THEN 'UNKNOWN'
    END AS delay_reasons_code
FROM matched
