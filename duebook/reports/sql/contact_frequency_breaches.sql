WITH days AS (
    SELECT debtor_id, activity_date, count(*) AS day_contacts
    FROM clean_activities JOIN clean_accounts USING (account_id)
    GROUP BY ALL
)
SELECT d.debtor_id, d.activity_date, d.day_contacts, sum(e.day_contacts)::BIGINT AS week_contacts
FROM days d
JOIN days e ON d.debtor_id = e.debtor_id AND d.activity_date - e.activity_date BETWEEN 0 AND 6
GROUP BY ALL
HAVING week_contacts > 7
