SELECT table_name, landed_month, row_count, row_count - n AS undated_rows, future_rows,
    lags[(50 * n + 99) // 100] AS median_lag,
    lags[(99 * n + 99) // 100] AS p99_lag,
    lags[n] AS max_lag
FROM (
    SELECT source_table AS table_name, strftime(landed_date, '%Y-%m') AS landed_month,
        count(*) AS row_count, count(event_date) AS n,
        count(*) FILTER (event_date > landed_date) AS future_rows,
        list(landed_date - event_date ORDER BY landed_date - event_date NULLS LAST) AS lags
    FROM raw_facts
    GROUP BY ALL
)
