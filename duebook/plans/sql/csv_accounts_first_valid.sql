WITH records AS (
    SELECT file_name, line_no, map(list(column_name), list(cell)) AS cells
    FROM landed_cells
    WHERE feed = 'accounts'
    GROUP BY ALL
    HAVING count(*) FILTER (
        column_name IN ('original_balance', 'current_balance') AND NOT is_number
        OR column_name = 'days_overdue' AND NOT is_whole
        OR column_name = 'placement_date' AND NOT is_day) = 0
),
typed AS (
    SELECT file_name, line_no,
        cells['account_id'] AS account_id,
        cells['debtor_id'] AS debtor_id,
        cells['original_creditor'] AS original_creditor,
        try_cast(cells['original_balance'] AS DECIMAL(18, 2)) AS original_balance,
        try_cast(cells['current_balance'] AS DECIMAL(18, 2)) AS current_balance,
        try_cast(cells['placement_date'] AS DATE) AS placement_date,
        try_cast(cells['days_overdue'] AS BIGINT) AS days_overdue,
        cells['debt_age_bucket'] AS debt_age_bucket,
        cells['status'] AS status,
        cells['assigned_agent'] AS assigned_agent
    FROM records
)
SELECT * FROM typed
WHERE original_balance > 0
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY file_name, line_no) = 1
