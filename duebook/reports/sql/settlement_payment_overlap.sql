SELECT settlement_id, s.account_id, settlement_date, settled_amount,
    count(*) AS matching_payments, min(payment_date) AS first_payment_date
FROM (SELECT *, row_number() OVER () AS settlement_row FROM clean_settlements) s
JOIN clean_payments p ON p.account_id = s.account_id AND amount = settled_amount
    AND abs(payment_date - settlement_date) <= 7
GROUP BY settlement_row, settlement_id, s.account_id, settlement_date, settled_amount
