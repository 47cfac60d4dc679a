SELECT 'unknown_debtor' AS check_name, count(*) AS checked_rows,
    count(*) FILTER (d.src_order IS NULL) AS failed_rows
FROM clean_accounts LEFT JOIN first_debtors d USING (debtor_id)
UNION ALL
SELECT 'negative_balance', count(*), count(*) FILTER (current_balance < 0) FROM clean_accounts
UNION ALL
SELECT 'balance_grew', count(*), count(*) FILTER (current_balance > original_balance)
FROM clean_accounts
UNION ALL
SELECT 'closed_with_balance', count(*),
    count(*) FILTER (current_balance > 0 AND status IN ('settled', 'paid_in_full'))
FROM clean_accounts
UNION ALL
SELECT 'contact_before_placement', count(*), count(*) FILTER (activity_date < placement_date)
FROM clean_activities JOIN clean_accounts USING (account_id)
UNION ALL
SELECT 'payment_before_placement', count(*), count(*) FILTER (payment_date < placement_date)
FROM clean_payments JOIN clean_accounts USING (account_id)
UNION ALL
SELECT 'due_before_created', count(*), count(*) FILTER (promised_date < created_date)
FROM clean_ptps
UNION ALL
SELECT 'balance_mismatch', count(*), count(*) FILTER (s.original_balance <> a.original_balance)
FROM clean_settlements s JOIN clean_accounts a USING (account_id)
