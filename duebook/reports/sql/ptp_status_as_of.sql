SELECT ptp_id, account_id, promised_date, promised_amount, status AS recorded_status,
    if(promised_date > DATE '2026-06-01', 'pending', status) AS status_as_of
FROM clean_ptps
