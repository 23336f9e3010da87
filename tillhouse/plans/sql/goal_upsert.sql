-- uses: parsed_posts
SELECT goal_month, brand, goal, updated_at
FROM (
    SELECT *, 0 AS arrival FROM revenue_goals
    UNION ALL
    SELECT date_trunc('month', received_at AT TIME ZONE 'America/Sao_Paulo')::DATE, coalesce(nullif(name, ''), 'all'),
           TRY_CAST(posted AS DECIMAL(12, 2)) AS goal, received_at, arrival
    FROM parsed_posts WHERE route = 'goal' AND posted > 0 AND goal IS NOT NULL
)
QUALIFY arrival = max(arrival) OVER (PARTITION BY goal_month, brand)
