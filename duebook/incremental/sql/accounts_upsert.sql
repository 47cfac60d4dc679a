SELECT * EXCLUDE (src_order, extract_date), extract_date,
    if(account_id IN (FROM clean_ids), 'updated', 'inserted') AS origin
FROM latest_updates
UNION ALL
SELECT * EXCLUDE (src_order, recovery_pct), NULL, 'kept'
FROM clean_accounts ANTI JOIN latest_updates USING (account_id)
