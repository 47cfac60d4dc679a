SELECT grouping(original_creditor, debt_age_bucket, status)::BIGINT AS rolled_up,
    original_creditor, debt_age_bucket, status,
    count(*) AS accounts, count(DISTINCT debtor_id) AS debtors,
    sum(original_balance)::DECIMAL(28, 2) AS total_original,
    coalesce(sum(original_balance::DECIMAL(28, 2) - current_balance), 0)::DECIMAL(28, 2)
        AS total_recovered,
    total_recovered::DOUBLE / total_original::DOUBLE AS weighted_recovery
FROM clean_accounts
GROUP BY CUBE (original_creditor, debt_age_bucket, status)
HAVING count(*) > 0
