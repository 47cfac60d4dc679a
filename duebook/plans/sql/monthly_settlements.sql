SELECT strftime(settlement_date, '%Y-%m') AS month,
    sum(settled_amount)::DECIMAL(28, 2) AS settlements_collected
FROM clean_settlements
GROUP BY ALL
