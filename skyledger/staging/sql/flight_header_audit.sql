-- uses: flight_file_headers
WITH lists AS (
    SELECT
        *,
        [name FOR name IN required IF name NOT IN names] AS missing,
        [name FOR name IN names IF name NOT IN required] AS extra,
        [name FOR name IN names IF len([n FOR n IN names IF n = name]) > 1] AS repeated
    FROM flight_file_headers
)
SELECT
    source_file,
    len(names)::INT AS header_columns,
    list_aggregate(list_sort(missing), 'string_agg', ',') AS missing_columns,
    list_aggregate(list_sort(list_distinct(extra)), 'string_agg', ',') AS extra_columns,
    list_aggregate(list_sort(list_distinct(repeated)), 'string_agg', ',') AS repeated_columns,
    names = required AS standard_order
FROM lists
