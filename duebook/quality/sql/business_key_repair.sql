WITH repairs AS (
    SELECT account_id, count(*) AS fact_rows,
        ltrim(regexp_extract(account_id, '[0-9]+'), '0') AS digits,
        CASE WHEN regexp_full_match(account_id, ' *([aA][cC][cC])?[0-9]+ *')
            THEN 'ACC' || repeat('0', 8 - length(digits)) || digits END AS repaired_id
    FROM raw_facts ANTI JOIN clean_ids USING (account_id)
    WHERE account_id IS NOT NULL
    GROUP BY account_id
)
SELECT account_id, fact_rows, repaired_id,
    coalesce(repaired_id IN (FROM clean_ids), false) AS resolves
FROM repairs
