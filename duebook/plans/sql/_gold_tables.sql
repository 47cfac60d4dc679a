-- The five Gold tables.
gold_recovery AS (
    SELECT debt_age_bucket, count(account_id) AS accounts,
        sum(original_balance)::DECIMAL(28, 2) AS total_original_balance,
        coalesce(sum(current_balance), 0)::DECIMAL(28, 2) AS total_current_balance,
        round_even(avg(round_even(recovery_pct * 10000, 0)), 0) / 100 AS avg_recovery_pct
    FROM clean_accounts
    WHERE debt_age_bucket IS NOT NULL
    GROUP BY ALL
),
gold_statuses AS (
    SELECT status, count(*) AS count FROM clean_ptps WHERE status IS NOT NULL GROUP BY ALL
),
gold_agents AS (
    SELECT assigned_agent, count(account_id) AS accounts_managed,
        coalesce(sum(original_balance::DECIMAL(28, 2) - current_balance), 0)::DECIMAL(28, 2)
            AS total_recovered
    FROM clean_accounts
    WHERE assigned_agent IS NOT NULL
    GROUP BY ALL
),
discount_bands (discount_band, above, up_to) AS (
    VALUES ('0-30%', 0e0, 0.3e0), ('30-50%', 0.3e0, 0.5e0), ('50-70%', 0.5e0, 0.7e0),
        ('70%+', 0.7e0, 1e0)
),
gold_discounts AS (
    SELECT discount_band, count(settlement_id) AS settlements,
        coalesce(sum(original_balance), 0)::DECIMAL(28, 2) AS total_original,
        coalesce(sum(settled_amount), 0)::DECIMAL(28, 2) AS total_settled
    FROM discount_bands
    LEFT JOIN clean_settlements ON discount_pct > above AND discount_pct <= up_to
    GROUP BY ALL
),
gold_months AS (
    SELECT strftime(cash_date, '%Y-%m') AS month,
        sum(if(is_settlement, 0, amount))::DECIMAL(28, 2) AS payments_collected,
        sum(if(is_settlement, amount, 0))::DECIMAL(28, 2) AS settlements_collected,
        sum(amount)::DECIMAL(28, 2) AS total_cash_collected
    FROM clean_cash
    GROUP BY ALL
)
