SELECT file_name, line_no,
    max(cell) FILTER (column_name = 'payment_id') AS payment_id,
    max(cell) FILTER (column_name = 'account_id') AS account_id,
    try_cast(max(cell) FILTER (column_name = 'payment_date') AS DATE) AS payment_date,
    try_cast(max(cell) FILTER (column_name = 'amount') AS DECIMAL(18, 2)) AS amount,
    max(cell) FILTER (column_name = 'payment_method') AS payment_method
FROM landed_cells
WHERE feed = 'payments'
GROUP BY ALL
HAVING count(*) FILTER (
    column_name = 'amount' AND NOT is_number OR column_name = 'payment_date' AND NOT is_day) = 0
