SELECT *, dense_rank() OVER (ORDER BY kept_rate DESC) AS rate_rank
FROM (
    SELECT assigned_agent,
        count(*) FILTER (p.status = 'kept') AS kept,
        count(*) FILTER (p.status = 'broken') AS broken,
        coalesce(round_even(kept / nullif(kept + broken, 0) * 100 * 100, 0) / 100, 0) AS kept_rate
    FROM clean_accounts LEFT JOIN clean_ptps p USING (account_id)
    WHERE assigned_agent IS NOT NULL
    GROUP BY assigned_agent
)
