SELECT *, accounts / sum(accounts) OVER (PARTITION BY from_bucket) AS roll_rate
FROM (
    SELECT a.debt_age_bucket AS from_bucket,
        CASE WHEN u.src_order IS NULL THEN 'no_update'
             WHEN u.status IN ('settled', 'paid_in_full', 'written_off') THEN u.status
             ELSE u.debt_age_bucket END AS to_state,
        count(*) AS accounts,
        coalesce(sum(a.current_balance), 0)::DECIMAL(28, 2) AS opening_balance
    FROM open_accounts a LEFT JOIN latest_updates u USING (account_id)
    GROUP BY ALL
)
