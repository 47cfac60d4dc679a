SELECT source_table, record_id, account_id, src_order IS NOT NULL AS matched, assigned_agent,
    original_balance, current_balance
FROM raw_facts LEFT JOIN clean_accounts USING (account_id)
