-- uses: flight_file_records, dry_run_flight_files
SELECT
    source_file,
    record_no,
    row_number() OVER (ORDER BY source_file, record_no) AS flight_raw_id,
    year(try_cast(field['flightdate'] AS DATE))::INT AS flight_year,
    month(try_cast(field['flightdate'] AS DATE))::INT AS flight_month,
    try_cast(field['flightdate'] AS DATE) AS flight_dt,
    field['reporting_airline'] AS carrier_code,
    field['tail_number'] AS tail_num,
    field['flight_number_reporting_airline'] AS carrier_flight_number,
    field['origin'] AS origin_code,
    field['dest'] AS dest_code,
    try_cast(field['distance'] AS DECIMAL(12, 2)) AS distance,
    field['crsdeptime'] AS scheduled_dep_tm,
    field['deptime'] AS actual_dep_tm,
    try_cast(field['depdelayminutes'] AS DECIMAL(12, 2)) AS dep_delay_min,
    field['crsarrtime'] AS scheduled_arr_tm,
    field['arrtime'] AS actual_arr_tm,
    try_cast(field['arrdelayminutes'] AS DECIMAL(12, 2)) AS arr_delay_min,
    try_cast(field['taxiout'] AS DECIMAL(12, 2)) AS taxi_out_min,
    field['wheelsoff'] AS wheels_off_tm,
    field['wheelson'] AS wheels_on_tm,
    try_cast(field['taxiin'] AS DECIMAL(12, 2)) AS taxi_in_min,
    try_cast(field['carrierdelay'] AS DECIMAL(12, 2)) AS carrier_delay_min,
    try_cast(field['weatherdelay'] AS DECIMAL(12, 2)) AS weather_delay_min,
    try_cast(field['nasdelay'] AS DECIMAL(12, 2)) AS nas_delay_min,
    try_cast(field['securitydelay'] AS DECIMAL(12, 2)) AS security_delay_min,
    try_cast(field['lateaircraftdelay'] AS DECIMAL(12, 2)) AS late_aircraft_min,
    try_cast(field['cancelled'] AS DOUBLE) = 1 AS cancelled,
    field['cancellationcode'] AS cancellation_code
FROM flight_file_records JOIN dry_run_flight_files USING (source_file)
WHERE fault IS NULL
