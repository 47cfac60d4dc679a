SELECT account_id, placement_date, age AS days_overdue, bucket AS debt_age_bucket, stored_bucket,
    bucket IS DISTINCT FROM stored_bucket AS is_stale
FROM (
    SELECT account_id, placement_date, debt_age_bucket AS stored_bucket,
        DATE '2026-06-01' - placement_date AS age,
        CASE WHEN age > 365 THEN '365+' WHEN age > 180 THEN '181-365' WHEN age > 90 THEN '91-180'
             WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60' WHEN age <= 30 THEN '0-30'
        END AS bucket
    FROM clean_accounts
)
