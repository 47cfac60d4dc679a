SELECT account_id, status, original_balance, current_balance,
    coalesce(paid, 0)::DECIMAL(28, 2) AS payments_total,
    if(settled, 0, original_balance - payments_total)::DECIMAL(28, 2) AS expected_balance,
    (current_balance - expected_balance)::DECIMAL(28, 2) AS difference
FROM clean_accounts
LEFT JOIN (SELECT account_id, sum(amount) AS paid FROM clean_payments GROUP BY ALL)
    USING (account_id)
LEFT JOIN (SELECT DISTINCT account_id, true AS settled FROM clean_settlements) USING (account_id)
WHERE account_id IS NOT NULL AND current_balance IS DISTINCT FROM expected_balance
