-- uses: dry_run_flight_files, stage_flight_records, flight_successes
WITH delivered AS (
    SELECT source_file, * EXCLUDE (source_file, flight_raw_id, flight_year, flight_month, record_no)
    FROM stage_flight_records
),
stored AS (
    SELECT source_file, * EXCLUDE (source_file, flight_raw_id, flight_year, flight_month, loaded_at)
    FROM flights_raw
),
added AS (FROM delivered EXCEPT ALL FROM stored),
dropped AS (FROM stored EXCEPT ALL FROM delivered),
compared AS (
    SELECT
        f.source_file,
        fault,
        (SELECT count(*) FROM stored WHERE source_file = f.source_file) AS staged_rows,
        (SELECT count(*) FROM added WHERE source_file = f.source_file) AS only_in_file,
        (SELECT count(*) FROM dropped WHERE source_file = f.source_file) AS only_in_staging
    FROM dry_run_flight_files AS f SEMI JOIN flight_successes USING (source_file)
)
SELECT *, fault IS NOT NULL OR only_in_file + only_in_staging > 0 AS has_changed FROM compared
