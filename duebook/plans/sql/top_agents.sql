SELECT row_number() OVER (ORDER BY total_recovered DESC, assigned_agent) AS "position", *
FROM gold_agents
QUALIFY "position" <= 5
