SELECT account_id, status, assigned_agent, original_balance,
    coalesce(c.n, 0) AS contacts, last_contact_date,
    coalesce(p.n, 0) AS promises,
    coalesce(kept, 0) AS promises_kept,
    coalesce(broken, 0) AS promises_broken,
    coalesce(paid, 0)::DECIMAL(28, 2) AS payments_total, last_payment_date,
    coalesce(settled, 0)::DECIMAL(28, 2) AS settlements_total,
    (payments_total + settlements_total)::DOUBLE / original_balance::DOUBLE AS cash_recovery
FROM clean_accounts
LEFT JOIN (SELECT account_id, count(*) AS n, max(activity_date) AS last_contact_date
    FROM clean_activities GROUP BY ALL) c USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS n, count(*) FILTER (status = 'kept') AS kept,
        count(*) FILTER (status = 'broken') AS broken
    FROM clean_ptps GROUP BY ALL) p USING (account_id)
LEFT JOIN (SELECT account_id, sum(amount) AS paid, max(payment_date) AS last_payment_date
    FROM clean_payments GROUP BY ALL) USING (account_id)
LEFT JOIN (SELECT account_id, sum(settled_amount) AS settled FROM clean_settlements GROUP BY ALL)
    USING (account_id)
WHERE account_id IS NOT NULL
