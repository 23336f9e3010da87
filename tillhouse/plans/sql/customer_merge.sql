-- uses: order_versions, live_orders
WITH unstored AS (
    SELECT * FROM live_orders ANTI JOIN food_orders USING (store_id, source_order_id)
), contacts AS (
    SELECT store_id, source_customer_id, customer_name, phone, 0 AS arrival FROM diners
    UNION ALL
    SELECT store_id, source_customer_id, customer_name, phone, arrival FROM order_versions
    WHERE source_customer_id IS NOT NULL AND (feed = 'pos_sale' OR arrival IN (SELECT first_arrival FROM unstored))
), people AS (
    SELECT store_id, source_customer_id,
           last(customer_name ORDER BY arrival) FILTER (customer_name IS NOT NULL) AS customer_name,
           last(phone ORDER BY arrival) FILTER (phone IS NOT NULL) AS phone
    FROM contacts GROUP BY ALL
), placed AS (
    SELECT d.store_id, d.source_customer_id, o.created_at, coalesce(l.total, o.total) AS total
    FROM food_orders o LEFT JOIN live_orders l USING (store_id, source_order_id) JOIN diners d USING (customer_id)
    UNION ALL
    SELECT store_id, source_customer_id, created_at, total FROM unstored
)
SELECT store_id, source_customer_id, customer_name, phone, count(total) AS orders,
       coalesce(sum(total), 0)::DECIMAL(22, 2) AS spend,
       min(created_at) AS first_order_at, max(created_at) AS last_order_at
FROM people LEFT JOIN placed USING (store_id, source_customer_id) GROUP BY ALL
