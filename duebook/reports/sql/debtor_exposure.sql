SELECT debtor_id, src_order IS NOT NULL AS is_known, region, age_band, employment_status,
    coalesce(held, 0) AS accounts,
    coalesce(o.n, 0) AS open_accounts,
    coalesce(o.creditors, 0) AS creditors,
    coalesce(o.agents, 0) AS agents,
    coalesce(o.balance, 0)::DECIMAL(28, 2) AS open_balance, oldest_placement
FROM (SELECT debtor_id FROM debtors UNION SELECT debtor_id FROM clean_accounts)
LEFT JOIN first_debtors USING (debtor_id)
LEFT JOIN (SELECT debtor_id, count(*) AS held FROM clean_accounts GROUP BY ALL) USING (debtor_id)
LEFT JOIN (
    SELECT debtor_id, count(*) AS n, count(DISTINCT original_creditor) AS creditors,
        count(DISTINCT assigned_agent) AS agents, sum(current_balance) AS balance,
        min(placement_date) AS oldest_placement
    FROM open_accounts GROUP BY ALL) o USING (debtor_id)
WHERE debtor_id IS NOT NULL
