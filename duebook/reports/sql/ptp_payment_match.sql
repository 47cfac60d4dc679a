SELECT *,
    CASE WHEN promised_date > DATE '2026-06-01' THEN 'pending'
         WHEN paid_amount >= promised_amount THEN 'kept' ELSE 'broken' END AS found_status,
    status IS NOT DISTINCT FROM found_status AS agrees
FROM (
    SELECT * EXCLUDE (landed_date),
        (SELECT coalesce(sum(amount), 0) FROM clean_payments y WHERE y.account_id = p.account_id
            AND payment_date BETWEEN created_date AND promised_date)::DECIMAL(28, 2) AS paid_amount
    FROM clean_ptps p
    WHERE created_date IS NOT NULL AND promised_date IS NOT NULL
)
