SELECT 'recovery_by_debt_age_bucket' AS gold_table, debt_age_bucket AS label,
    accounts AS item_count, total_current_balance AS amount
FROM gold_recovery
UNION ALL
SELECT 'ptp_status_summary', status, count, NULL FROM gold_statuses
UNION ALL
SELECT 'agent_performance_leaderboard', assigned_agent, accounts_managed, total_recovered
FROM gold_agents
UNION ALL
SELECT 'settlement_discount_analysis', discount_band, settlements, total_settled FROM gold_discounts
UNION ALL
SELECT 'monthly_cash_collected', month, NULL, total_cash_collected FROM gold_months
