-- uses: fact_rows, fact_key_violations
WITH tests AS (
    SELECT
        fact,
        unnest(['number_not_null', 'instant_not_null', 'origin_not_null', 'unique_key']) AS test
    FROM (VALUES ('flights_performed'), ('flights_cancelled')) AS facts(fact)
),
counted AS (
    SELECT fact, test, coalesce(sum(CASE test
        WHEN 'number_not_null' THEN if(carrier_flight_number IS NULL, fact_rows, 0)
        WHEN 'instant_not_null' THEN if(key_dttm IS NULL, fact_rows, 0)
        WHEN 'origin_not_null' THEN if(origin_airport_dk IS NULL, fact_rows, 0)
        ELSE repeated::INT
    END), 0)::BIGINT AS failures
    FROM tests LEFT JOIN fact_key_violations USING (fact)
    GROUP BY fact, test
)
SELECT
    fact,
    test,
    (SELECT count(*) FROM fact_rows WHERE fact_rows.fact = counted.fact) AS fact_rows,
    failures,
    failures = 0 AS passed
FROM counted
