SELECT source_table, record_id, account_id, event_date, landed_date,
    CASE WHEN account_id IS NULL THEN 'missing_account'
         WHEN account_id IN (SELECT account_id FROM accounts) THEN 'rejected_account'
         ELSE 'unknown_account' END AS reason
FROM raw_facts ANTI JOIN clean_ids USING (account_id)
