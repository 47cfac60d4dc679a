WITH new_book AS (
    SELECT * FROM latest_updates
    UNION ALL BY NAME
    SELECT * FROM clean_accounts ANTI JOIN latest_updates USING (account_id)
),
new_board AS (
    SELECT assigned_agent, count(account_id) AS accounts_managed,
        coalesce(sum(original_balance::DECIMAL(28, 2) - current_balance), 0)::DECIMAL(28, 2)
            AS total_recovered
    FROM new_book
    WHERE assigned_agent IS NOT NULL
    GROUP BY ALL
)
SELECT n.*, (n.total_recovered - coalesce(o.total_recovered, 0))::DECIMAL(28, 2) AS recovered_change
FROM new_board n LEFT JOIN gold_agents o USING (assigned_agent)
