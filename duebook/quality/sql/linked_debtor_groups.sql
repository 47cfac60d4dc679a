WITH RECURSIVE holdings AS (
    SELECT account_id, debtor_id FROM accounts
    UNION
    SELECT account_id, debtor_id FROM account_updates
),
links AS (
    SELECT DISTINCT a.debtor_id AS one, b.debtor_id AS other
    FROM holdings a JOIN holdings b USING (account_id)
    WHERE a.debtor_id <> b.debtor_id
),
-- Only an id that is smaller than all its neighbours can name a group.
reached (origin, debtor_id) AS (
    SELECT one, one FROM links GROUP BY one HAVING one < min(other)
    UNION
    SELECT origin, other FROM reached JOIN links ON debtor_id = one
)
SELECT debtor_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT debtor_id, min(origin) AS group_id FROM reached GROUP BY ALL)
