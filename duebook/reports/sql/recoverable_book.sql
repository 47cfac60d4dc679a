SELECT (3 - grouping(original_creditor) - grouping(region) - grouping(employment_status))::BIGINT
        AS depth,
    original_creditor, region, employment_status, count(*) AS accounts,
    coalesce(sum(current_balance), 0)::DECIMAL(28, 2) AS recoverable_balance
FROM open_accounts LEFT JOIN first_debtors USING (debtor_id)
GROUP BY ROLLUP (original_creditor, region, employment_status)
