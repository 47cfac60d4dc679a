WITH month_ends AS (
    SELECT last_day(DATE '2024-01-01' + to_months(n::INTEGER)) AS month_end FROM range(29) t(n)
),
positions AS (
    SELECT month_end, a.account_id, month_end - placement_date AS age,
        original_balance - sum(if(NOT is_settlement, amount, 0)) AS balance,
        count(*) FILTER (is_settlement) AS settlements
    FROM month_ends JOIN clean_accounts a ON placement_date <= month_end
    LEFT JOIN clean_cash c ON c.account_id = a.account_id AND cash_date <= month_end
    GROUP BY month_end, a.account_id, placement_date, original_balance
)
SELECT month_end,
    CASE WHEN age > 365 THEN '365+' WHEN age > 180 THEN '181-365' WHEN age > 90 THEN '91-180'
         WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' ELSE '0-30' END AS debt_age_bucket,
    count(*) AS accounts, sum(balance)::DECIMAL(28, 2) AS outstanding_balance
FROM positions
WHERE balance > 0 AND settlements = 0
GROUP BY ALL
