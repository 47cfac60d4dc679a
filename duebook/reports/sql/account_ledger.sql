SELECT account_id, cash_date AS entry_date, day_cash,
    (sum(day_cash) OVER (PARTITION BY account_id ORDER BY cash_date))::DECIMAL(28, 2)
        AS cash_to_date,
    if(cash_date >= settled_on, 0, original_balance - cash_to_date)::DECIMAL(28, 2)
        AS remaining_balance
FROM (SELECT account_id, cash_date, sum(amount)::DECIMAL(28, 2) AS day_cash
    FROM clean_cash WHERE cash_date IS NOT NULL GROUP BY ALL)
JOIN clean_accounts USING (account_id)
LEFT JOIN (SELECT account_id, min(settlement_date) AS settled_on
    FROM clean_settlements GROUP BY ALL) USING (account_id)
