WITH members AS (
    SELECT *, date_trunc('month', placement_date) AS began
    FROM clean_accounts
    WHERE placement_date BETWEEN DATE '2024-01-01' AND DATE '2026-05-31'
),
curve_points AS (
    SELECT *, unnest(generate_series(0, date_diff('month', began, DATE '2026-05-01')))
        AS months_on_book
    FROM (SELECT began, sum(original_balance)::DECIMAL(28, 2) AS placed_balance
        FROM members GROUP BY ALL)
),
cash AS (
    SELECT began, greatest(date_diff('month', began, cash_date), 0) AS months_on_book,
        sum(amount) AS amount
    FROM members JOIN clean_cash USING (account_id)
    WHERE cash_date <= DATE '2026-05-31'
    GROUP BY ALL
)
SELECT strftime(began, '%Y-%m') AS vintage, months_on_book, placed_balance,
    coalesce(amount, 0)::DECIMAL(28, 2) AS month_cash,
    (sum(month_cash) OVER (PARTITION BY began ORDER BY months_on_book))::DECIMAL(28, 2)
        AS cumulative_cash,
    cumulative_cash::DOUBLE / placed_balance::DOUBLE AS recovery
FROM curve_points LEFT JOIN cash USING (began, months_on_book)
