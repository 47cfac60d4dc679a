WITH latest AS (
    SELECT account_id, coalesce(discount_band, 'no_band') AS band
    FROM clean_settlements
    LEFT JOIN discount_bands ON discount_pct > above AND discount_pct <= up_to
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY settlement_date DESC NULLS LAST,
        settlement_id DESC NULLS LAST,
        if(isnan(discount_pct), NULL, discount_pct) DESC NULLS LAST) = 1
)
SELECT coalesce(band, 'unsettled') AS discount_band, count(*) AS accounts,
    sum(original_balance)::DECIMAL(28, 2) AS total_original,
    coalesce(sum(cash), 0)::DECIMAL(28, 2) AS total_cash,
    total_cash::DOUBLE / total_original::DOUBLE AS cash_recovery
FROM clean_accounts
LEFT JOIN latest USING (account_id)
LEFT JOIN (SELECT account_id, sum(amount) AS cash FROM clean_cash GROUP BY ALL) USING (account_id)
GROUP BY band
