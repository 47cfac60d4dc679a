WITH verdicts AS (
    SELECT 'accounts' AS table_name,
        CASE WHEN original_balance IS NULL THEN 'missing_amount'
             WHEN original_balance <= 0 THEN 'non_positive_amount'
             WHEN src_order NOT IN (SELECT src_order FROM clean_accounts) THEN 'duplicate_id'
             ELSE 'passed' END AS verdict
    FROM accounts
    UNION ALL
    SELECT source_table,
        CASE WHEN account_id IS NULL THEN 'missing_account'
             WHEN account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
                THEN 'unknown_account'
             WHEN account_id NOT IN (FROM clean_ids) THEN 'rejected_account'
             WHEN source_table = 'collection_activities' THEN 'passed'
             WHEN amount IS NULL THEN 'missing_amount'
             WHEN amount <= 0 THEN 'non_positive_amount'
             ELSE 'passed' END
    FROM raw_facts
)
SELECT table_name, verdict, count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share_pct
FROM verdicts
GROUP BY table_name, verdict
