-- uses: staged_values
WITH counted AS (
    SELECT
        *,
        date_trunc('month', timezone('UTC', loaded_at))::DATE AS load_month,
        count(value) OVER (PARTITION BY load_month, column_name, value) AS frequency
    FROM staged_values
)
SELECT
    load_month,
    column_name,
    count(*) AS rows_cnt,
    count(*) - count(value) AS null_cnt,
    count(DISTINCT value) AS distinct_cnt,
    max(frequency) AS top_value_cnt
FROM counted
GROUP BY ALL
