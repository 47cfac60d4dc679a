WITH durations AS (
    SELECT original_creditor, min(payment_date) AS first_paid,
        coalesce(first_paid, DATE '2026-05-31') - placement_date AS days
    FROM clean_accounts a
    LEFT JOIN clean_payments p ON p.account_id = a.account_id
        AND payment_date >= placement_date AND payment_date < DATE '2026-06-01'
    WHERE a.account_id IS NOT NULL AND placement_date < DATE '2026-06-01'
    GROUP BY a.account_id, original_creditor, placement_date
),
steps AS (
    SELECT DISTINCT original_creditor, days AS days_on_book,
        count(*) OVER (PARTITION BY original_creditor ORDER BY days DESC) AS at_risk,
        count(first_paid) OVER (PARTITION BY original_creditor, days) AS first_payments
    FROM durations
)
SELECT *, 1 - product(1 - first_payments / at_risk) OVER (
    PARTITION BY original_creditor ORDER BY days_on_book) AS paid_share
FROM steps
WHERE first_payments > 0
