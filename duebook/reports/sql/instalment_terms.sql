SELECT account_id, current_balance,
    (round_even(promise_base * 0.1e0 * 100, 0)::HUGEINT * 0.01)::DECIMAL(28, 2) AS min_promise,
    (round_even(promise_base * 100, 0)::HUGEINT * 0.01)::DECIMAL(28, 2) AS max_promise,
    (round_even(payment_base * 0.05e0 * 100, 0)::HUGEINT * 0.01)::DECIMAL(28, 2) AS min_payment,
    (round_even(payment_base * 0.5e0 * 100, 0)::HUGEINT * 0.01)::DECIMAL(28, 2) AS max_payment,
    DATE '2026-06-01' + 3 AS earliest_due,
    DATE '2026-06-01' + 29 AS latest_due
FROM (
    SELECT *, if(current_balance < 100, 100, current_balance)::DOUBLE AS promise_base,
        if(current_balance < 50, 50, current_balance)::DOUBLE AS payment_base
    FROM open_accounts
)
