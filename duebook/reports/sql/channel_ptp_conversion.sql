WITH winning_contacts AS (
    SELECT account_id, activity_date, channel
    FROM clean_activities
    WHERE outcome = 'promise_to_pay' AND activity_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, activity_date
        ORDER BY activity_id DESC NULLS LAST, channel DESC NULLS LAST) = 1
)
SELECT activity_date IS NOT NULL AS attributed, channel, count(*) AS promises,
    count(*) FILTER (status = 'kept') AS kept,
    count(*) FILTER (status = 'broken') AS broken,
    sum(if(status = 'kept', promised_amount, 0))::DECIMAL(28, 2) AS kept_amount,
    coalesce(round_even(kept / nullif(kept + broken, 0) * 100 * 100, 0) / 100, 0) AS kept_rate
FROM clean_ptps p
ASOF LEFT JOIN winning_contacts c ON p.account_id = c.account_id AND created_date >= activity_date
GROUP BY attributed, channel
