SELECT account_id FROM clean_ids
