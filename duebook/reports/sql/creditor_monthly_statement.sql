WITH events AS (
    SELECT original_creditor, placement_date AS day, original_balance FROM clean_accounts
    UNION ALL BY NAME
    SELECT original_creditor, cash_date AS day, account_id, amount, is_settlement
    FROM clean_cash JOIN clean_accounts USING (account_id)
)
SELECT original_creditor, strftime(day, '%Y-%m') AS month,
    count(original_balance) AS accounts_placed,
    coalesce(sum(original_balance), 0)::DECIMAL(28, 2) AS balance_placed,
    sum(if(NOT is_settlement, amount, 0))::DECIMAL(28, 2) AS payments_collected,
    sum(if(is_settlement, amount, 0))::DECIMAL(28, 2) AS settlements_collected,
    count(DISTINCT account_id) AS paying_accounts,
    (sum(coalesce(sum(amount), 0)) OVER (PARTITION BY original_creditor ORDER BY month))
        ::DECIMAL(28, 2) AS cash_to_date
FROM events
WHERE day IS NOT NULL
GROUP BY original_creditor, month
