SELECT *, count(*) OVER (PARTITION BY payment_id) AS times_delivered
FROM clean_payments
WHERE payment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY landed_date DESC, amount DESC,
    payment_date DESC NULLS LAST, account_id DESC, payment_method DESC NULLS LAST) = 1
