-- uses: past_orders, brand_scopes
WITH actuals AS (
    SELECT coalesce(scope, 'all') AS brand, coalesce(sum(total), 0)::DECIMAL(22, 2) AS actual
    FROM brand_scopes
    LEFT JOIN past_orders ON (scope IS NULL OR scope = brand) AND is_valid AND local_date >= DATE '2024-07-01'
    WHERE scope IS DISTINCT FROM 'all' GROUP BY scope
)
SELECT brand, goal, actual, 15 AS days_left, 100 * 16 / 31 AS elapsed_pct,
       (actual * 0.0625)::DECIMAL(22, 2) AS pace, (actual * 0.0625 * 31)::DECIMAL(22, 2) AS projection,
       (100 * actual / nullif(goal, 0))::DECIMAL(30, 8)::DECIMAL(18, 1) AS pct,
       CASE WHEN goal <> 0 THEN greatest(goal - actual, 0) END::DECIMAL(22, 2) AS gap,
       (gap / 15)::DECIMAL(30, 8)::DECIMAL(22, 2) AS needed_per_day,
       actual * 0.0625 * 31 >= nullif(goal, 0) AS on_pace, actual >= nullif(goal, 0) AS reached
FROM actuals LEFT JOIN (FROM revenue_goals WHERE goal_month = DATE '2024-07-01') USING (brand)
