WITH facts AS (
    SELECT agent_id, activity_date AS day, 1 AS contact FROM clean_activities
    UNION ALL BY NAME
    SELECT assigned_agent AS agent_id, promised_date AS day, p.status
    FROM clean_ptps p JOIN clean_accounts USING (account_id)
    UNION ALL BY NAME
    SELECT assigned_agent AS agent_id, cash_date AS day, amount
    FROM clean_cash JOIN clean_accounts USING (account_id)
),
months AS (
    SELECT agent_id, date_trunc('month', day) AS began, count(contact) AS contacts,
        count(*) FILTER (status = 'kept') AS promises_kept,
        count(*) FILTER (status = 'broken') AS promises_broken,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS cash
    FROM facts
    WHERE agent_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT m.agent_id, strftime(m.began, '%Y-%m') AS month, m.contacts, m.promises_kept,
    m.promises_broken, m.cash,
    rank() OVER (PARTITION BY m.began ORDER BY m.cash DESC) AS cash_rank,
    (m.cash - p.cash)::DECIMAL(28, 2) AS cash_change
FROM months m
LEFT JOIN months p ON p.agent_id = m.agent_id AND p.began + INTERVAL 1 MONTH = m.began
