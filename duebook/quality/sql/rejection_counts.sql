SELECT *, raw_rows - clean_rows AS rejected_rows
FROM (
    SELECT 'accounts' AS table_name, count(*) AS raw_rows,
        (SELECT count(*) FROM clean_accounts) AS clean_rows
    FROM accounts
    UNION ALL
    SELECT 'collection_activities', count(*), (SELECT count(*) FROM clean_activities)
    FROM collection_activities
    UNION ALL
    SELECT 'ptps', count(*), (SELECT count(*) FROM clean_ptps) FROM ptps
    UNION ALL
    SELECT 'payments', count(*), (SELECT count(*) FROM clean_payments) FROM payments
    UNION ALL
    SELECT 'settlements', count(*), (SELECT count(*) FROM clean_settlements) FROM settlements
)
