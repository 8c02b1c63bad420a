-- uses: flight_file_records
SELECT
    source_file,
    record_no::INT AS record_no,
    count(*) OVER (PARTITION BY source_file) AS records,
    field['flightdate'] AS flightdate,
    field['reporting_airline'] AS reporting_airline,
    field['origin'] AS origin,
    field['dest'] AS dest,
    field['depdelayminutes'] AS depdelayminutes,
    field['arrdelayminutes'] AS arrdelayminutes
FROM flight_file_records
QUALIFY record_no <= 5
