WITH promises AS (
    SELECT p.*, debt_age_bucket FROM clean_ptps p JOIN clean_accounts USING (account_id)
),
rates AS (
    SELECT debt_age_bucket, avg((status = 'kept')::INTEGER) AS rate
    FROM promises
    WHERE promised_date <= DATE '2026-06-01' AND status IN ('kept', 'broken')
    GROUP BY ALL
)
SELECT promised_date, count(*) AS promises, sum(promised_amount)::DECIMAL(28, 2) AS promised_total,
    sum(promised_amount::DOUBLE * coalesce(rate, 0)) AS expected_cash
FROM promises p LEFT JOIN rates r ON p.debt_age_bucket IS NOT DISTINCT FROM r.debt_age_bucket
WHERE promised_date > DATE '2026-06-01'
GROUP BY ALL
