-- uses: live_orders
SELECT store_id, source_customer_id, count(*) AS orders, sum(total)::DECIMAL(22, 2) AS spend,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM live_orders WHERE source_customer_id IS NOT NULL GROUP BY ALL
