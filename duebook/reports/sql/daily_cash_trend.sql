WITH days AS (
    SELECT cash_date, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS day_cash
    FROM (SELECT DATE '2024-01-01' + n::INTEGER AS cash_date FROM range(882) t(n))
    LEFT JOIN clean_cash USING (cash_date)
    GROUP BY ALL
)
SELECT d.cash_date, d.day_cash,
    (sum(e.day_cash) FILTER (d.cash_date - e.cash_date < 7))::DECIMAL(28, 2) AS cash_7_days,
    (sum(e.day_cash) FILTER (d.cash_date - e.cash_date < 30))::DECIMAL(28, 2) AS cash_30_days,
    (sum(e.day_cash) FILTER (last_day(e.cash_date) = last_day(d.cash_date)))::DECIMAL(28, 2)
        AS month_to_date,
    max(e.day_cash) FILTER (d.cash_date - e.cash_date = 364) AS cash_year_ago
FROM days d JOIN days e ON e.cash_date <= d.cash_date
GROUP BY d.cash_date, d.day_cash
