SELECT approved_by, count(*) AS settlements,
    coalesce(sum(original_balance::DECIMAL(28, 2) - settled_amount), 0)::DECIMAL(28, 2)
        AS balance_forgone,
    count(*) - count(usable) AS unusable_discounts,
    count(*) FILTER (usable > 0.7e0) AS deep_discounts,
    median(usable) AS median_discount
FROM (SELECT *, CASE WHEN discount_pct > 0 AND discount_pct <= 1 THEN discount_pct END AS usable
    FROM clean_settlements)
GROUP BY ALL
