SELECT DISTINCT source_file, try_cast(split_part(source_file, '/', 2) AS DATE) AS folder_date
FROM landing_lines
WHERE regexp_full_match(source_file, 'flights/\d{4}-\d\d-\d\d/.*\.csv\.gz')
    AND folder_date IS NOT NULL
