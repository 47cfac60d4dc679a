SELECT settlement_id, account_id, approved_by, settled_amount,
    (CASE WHEN discount_pct BETWEEN 0 AND 1
        THEN round_even(original_balance::DOUBLE * (1 - discount_pct) * 100, 0)
    END::HUGEINT * 0.01)::DECIMAL(28, 2) AS expected_amount,
    (settled_amount - expected_amount)::DECIMAL(28, 2) AS difference
FROM clean_settlements
