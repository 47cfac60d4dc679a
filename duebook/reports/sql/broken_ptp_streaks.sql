WITH numbered AS (
    SELECT account_id, promised_date, status, count(*) OVER (PARTITION BY account_id) AS resolved,
        row_number() OVER (
            PARTITION BY account_id ORDER BY promised_date, ptp_id NULLS FIRST, status) AS place
    FROM clean_ptps
    WHERE promised_date IS NOT NULL AND status IN ('kept', 'broken')
),
streaks AS (
    SELECT account_id, resolved, count(*) AS length, min(promised_date) AS began,
        max(place) AS last_place
    FROM (SELECT *, place - row_number() OVER (PARTITION BY account_id ORDER BY place) AS island
        FROM numbered WHERE status = 'broken')
    GROUP BY account_id, resolved, island
)
SELECT account_id, resolved AS resolved_promises, max(length) AS longest_streak,
    first(began ORDER BY length DESC, last_place) AS streak_start,
    max(if(last_place = resolved, length, 0)) AS current_streak
FROM streaks
GROUP BY account_id, resolved
HAVING max(length) >= 2
