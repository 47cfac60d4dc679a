-- Each table gets one row of nulls that is not counted, so that an empty table has columns too.
WITH cells AS (
    FROM (SELECT 'debtors' AS table_name, counted, COLUMNS(t.* EXCLUDE (counted))::VARCHAR
        FROM (SELECT *, 1 AS counted FROM debtors UNION ALL BY NAME SELECT 0 AS counted) t)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, counted))))
    UNION ALL
    FROM (SELECT 'accounts' AS table_name, counted, COLUMNS(t.* EXCLUDE (counted))::VARCHAR
        FROM (SELECT *, 1 AS counted FROM accounts UNION ALL BY NAME SELECT 0 AS counted) t)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, counted))))
    UNION ALL
    FROM (SELECT 'collection_activities' AS table_name, counted,
            COLUMNS(t.* EXCLUDE (counted))::VARCHAR
        FROM (SELECT *, 1 AS counted FROM collection_activities
            UNION ALL BY NAME SELECT 0 AS counted) t)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, counted))))
    UNION ALL
    FROM (SELECT 'ptps' AS table_name, counted, COLUMNS(t.* EXCLUDE (counted))::VARCHAR
        FROM (SELECT *, 1 AS counted FROM ptps UNION ALL BY NAME SELECT 0 AS counted) t)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, counted))))
    UNION ALL
    FROM (SELECT 'payments' AS table_name, counted, COLUMNS(t.* EXCLUDE (counted))::VARCHAR
        FROM (SELECT *, 1 AS counted FROM payments UNION ALL BY NAME SELECT 0 AS counted) t)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, counted))))
    UNION ALL
    FROM (SELECT 'settlements' AS table_name, counted, COLUMNS(t.* EXCLUDE (counted))::VARCHAR
        FROM (SELECT * REPLACE (if(discount_pct = 0, 0, discount_pct) AS discount_pct), 1 AS counted
            FROM settlements UNION ALL BY NAME SELECT 0 AS counted) t)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name, counted))))
)
SELECT table_name, column_name, sum(copies)::BIGINT AS row_count,
    sum(if(cell IS NULL, copies, 0))::BIGINT AS null_count,
    count(cell) AS distinct_count,
    max(if(cell IS NULL, 0, copies))::BIGINT AS top_count
FROM (SELECT table_name, column_name, cell, sum(counted) AS copies FROM cells GROUP BY ALL)
GROUP BY ALL
