SELECT account_id, count(*) AS raw_rows,
    count(*) FILTER (a.original_balance > 0) AS valid_rows,
    min(kept.src_order) AS kept_src_order,
    count(DISTINCT (a.debtor_id, a.original_creditor, a.original_balance, a.current_balance,
        a.placement_date, a.days_overdue, a.debt_age_bucket, a.status, a.assigned_agent))
        AS versions,
    count(DISTINCT a.debtor_id) AS debtors,
    sum(if(a.original_balance > 0 AND a.src_order <> kept.src_order, a.original_balance, 0))
        ::DECIMAL(28, 2) AS dropped_balance
FROM accounts a LEFT JOIN clean_accounts kept USING (account_id)
WHERE account_id IS NOT NULL
GROUP BY account_id
HAVING count(*) > 1
