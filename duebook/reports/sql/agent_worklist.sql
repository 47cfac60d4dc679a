SELECT assigned_agent,
    row_number() OVER (PARTITION BY assigned_agent ORDER BY current_balance DESC, account_id)
        AS "position",
    account_id, current_balance, last_contact_date
FROM open_accounts
LEFT JOIN (SELECT account_id, max(activity_date) AS last_contact_date FROM clean_activities
    WHERE activity_date <= DATE '2026-06-01' GROUP BY ALL) USING (account_id)
WHERE account_id IS NOT NULL AND assigned_agent IS NOT NULL AND current_balance > 0
    AND (last_contact_date IS NULL OR DATE '2026-06-01' - last_contact_date > 30)
    AND account_id NOT IN (
        SELECT account_id FROM clean_ptps WHERE promised_date > DATE '2026-06-01')
QUALIFY "position" <= 20
