SELECT source_table AS table_name, account_id, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY source_table))::BIGINT AS table_rows
FROM raw_facts
WHERE account_id IS NOT NULL
GROUP BY source_table, account_id
QUALIFY estimated_rows * 1000 >= table_rows
