WITH value_faults AS (
    SELECT feed, file_name, line_no,
        CASE WHEN bool_or(regexp_matches(column_name, '(amount|_balance|_pct)$') AND NOT is_number
                OR column_name = 'days_overdue' AND NOT is_whole) THEN 'bad_number'
             WHEN bool_or(ends_with(column_name, '_date') AND NOT is_day) THEN 'bad_date'
        END AS value_fault
    FROM landed_cells
    GROUP BY ALL
)
SELECT file_name, line_no, feed, coalesce(shape_fault, value_fault) AS reason, line_text
FROM landed_records LEFT JOIN value_faults USING (feed, file_name, line_no)
WHERE reason IS NOT NULL
