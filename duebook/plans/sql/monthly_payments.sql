SELECT strftime(payment_date, '%Y-%m') AS month, sum(amount)::DECIMAL(28, 2) AS payments_collected
FROM clean_payments
GROUP BY ALL
