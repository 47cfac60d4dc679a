WITH contacts AS (
    SELECT account_id, min(activity_date) AS contacted_on
    FROM clean_accounts JOIN clean_activities USING (account_id)
    WHERE activity_date >= placement_date GROUP BY ALL
),
promises AS (
    SELECT account_id, min(created_date) AS promised_on
    FROM contacts JOIN clean_ptps USING (account_id)
    WHERE created_date >= contacted_on GROUP BY ALL
),
receipts AS (
    SELECT account_id, min(payment_date) AS paid_on
    FROM promises JOIN clean_payments USING (account_id)
    WHERE payment_date >= promised_on GROUP BY ALL
)
SELECT strftime(placement_date, '%Y-%m') AS placement_month, count(*) AS placed,
    count(contacted_on) AS contacted, count(promised_on) AS promised, count(paid_on) AS paid,
    avg(paid_on - placement_date) AS avg_days_to_pay
FROM clean_accounts
LEFT JOIN contacts USING (account_id)
LEFT JOIN promises USING (account_id)
LEFT JOIN receipts USING (account_id)
GROUP BY ALL
