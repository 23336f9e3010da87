-- uses: past_orders
SELECT customer_id, count(*) FILTER (is_valid) AS orders, (sum(total) FILTER (is_valid))::DECIMAL(22, 2) AS spend,
       min(created_at) AS first_at, max(created_at) FILTER (is_valid) AS last_at
FROM past_orders WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING orders > 0
