SELECT strftime(cash_date, '%Y-%m') AS month,
    sum(if(is_late, 0, amount))::DECIMAL(28, 2) AS cash_at_close,
    sum(if(is_late, amount, 0))::DECIMAL(28, 2) AS late_cash,
    count(*) FILTER (is_late) AS late_rows,
    max(landed_date) FILTER (is_late) AS last_restated,
    sum(amount)::DECIMAL(28, 2) AS final_cash
FROM (SELECT *, landed_date > last_day(cash_date) AS is_late FROM clean_cash)
WHERE cash_date IS NOT NULL
GROUP BY ALL
