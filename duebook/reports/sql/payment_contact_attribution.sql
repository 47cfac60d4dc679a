WITH last_contacts AS (
    SELECT account_id, activity_date, agent_id, channel
    FROM clean_activities
    QUALIFY row_number() OVER (PARTITION BY account_id, activity_date ORDER BY
        activity_id DESC NULLS LAST, agent_id DESC NULLS LAST, channel DESC NULLS LAST) = 1
),
credited AS (
    SELECT activity_date IS NOT NULL AS attributed, agent_id, channel, amount
    FROM (SELECT *, row_number() OVER () AS payment_row FROM clean_payments) p
    LEFT JOIN last_contacts c
        ON p.account_id = c.account_id AND payment_date - activity_date BETWEEN 0 AND 30
    QUALIFY row_number() OVER (PARTITION BY payment_row ORDER BY activity_date DESC) = 1
)
SELECT attributed, agent_id, channel, count(*) AS payments, sum(amount)::DECIMAL(28, 2) AS cash
FROM credited
GROUP BY ALL
