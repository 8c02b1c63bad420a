-- uses: dry_run_flight_files, stage_flight_records
SELECT
    source_file,
    if(fault IS NULL, 'success', 'error') AS status,
    fault,
    count(record_no) AS staged_rows,
    count(*) FILTER (cancelled) AS cancelled_rows,
    min(flight_dt) AS min_flight_dt,
    max(flight_dt) AS max_flight_dt,
    sum(dep_delay_min)::DECIMAL(22, 2) AS total_dep_delay_min
FROM dry_run_flight_files LEFT JOIN stage_flight_records USING (source_file)
GROUP BY ALL
