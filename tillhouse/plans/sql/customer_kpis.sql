-- uses: past_orders
WITH scopes AS (
    SELECT channel AS scope FROM food_orders UNION SELECT NULL
), people AS (
    SELECT scope, customer_id, count(*) FILTER (is_valid) AS n, sum(total) FILTER (is_valid) AS spend,
           max(age) AS known_for, min(age) FILTER (is_valid) AS idle
    FROM scopes JOIN past_orders ON scope IS NULL OR scope = channel
    WHERE customer_id IS NOT NULL GROUP BY scope, customer_id HAVING n > 0
)
SELECT s.scope AS channel, count(customer_id) AS customers, count(*) FILTER (n >= 2) AS repeat_customers,
       (100 * repeat_customers / greatest(customers, 1))::DECIMAL(30, 8)::DECIMAL(18, 1) AS repeat_pct,
       count(*) FILTER (known_for <= 30) AS new_30d,
       coalesce(avg(spend), 0)::DECIMAL(30, 8)::DECIMAL(22, 2) AS mean_spend,
       count(*) FILTER (n >= 2 AND idle > 30) AS lapsed,
       coalesce(sum(spend) FILTER (n >= 2 AND idle > 30), 0)::DECIMAL(22, 2) AS lapsed_spend
FROM scopes s LEFT JOIN people p ON p.scope IS NOT DISTINCT FROM s.scope GROUP BY s.scope
