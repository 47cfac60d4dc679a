SELECT percentile, count(*) AS accounts,
    min(current_balance) AS min_balance, max(current_balance) AS max_balance,
    sum(current_balance)::DECIMAL(28, 2) AS total_balance,
    (sum(sum(current_balance)) OVER (ORDER BY percentile))::DOUBLE
        / (sum(sum(current_balance)) OVER ())::DOUBLE AS cumulative_share
FROM (
    SELECT current_balance,
        1 + 100 * (row_number() OVER (ORDER BY current_balance DESC) - 1) // count(*) OVER ()
            AS percentile
    FROM open_accounts
    WHERE current_balance > 0
)
GROUP BY percentile
