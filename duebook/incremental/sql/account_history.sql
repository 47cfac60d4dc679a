WITH states AS (
    FROM (
        SELECT *, true AS is_update FROM valid_updates
        UNION ALL BY NAME
        SELECT *, false AS is_update, DATE '2026-06-01' AS extract_date FROM clean_accounts
    )
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, extract_date ORDER BY is_update DESC, src_order DESC) = 1
),
changes AS (
    FROM states
    WINDOW by_date AS (PARTITION BY account_id ORDER BY extract_date)
    QUALIFY row_number() OVER by_date = 1
        OR status IS DISTINCT FROM lag(status) OVER by_date
        OR assigned_agent IS DISTINCT FROM lag(assigned_agent) OVER by_date
        OR current_balance IS DISTINCT FROM lag(current_balance) OVER by_date
)
SELECT account_id, extract_date AS valid_from,
    lead(extract_date) OVER (PARTITION BY account_id ORDER BY extract_date) AS valid_to,
    valid_to IS NULL AS is_current, status, assigned_agent, current_balance
FROM changes
