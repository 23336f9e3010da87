-- uses: past_orders
WITH taken AS (FROM past_orders WHERE is_valid AND local_date >= DATE '2024-06-18')
SELECT section, label, count(total) AS orders, coalesce(sum(total), 0)::DECIMAL(22, 2) AS revenue
FROM (
    SELECT 'total' AS section, 'all' AS label, total FROM range(1) LEFT JOIN taken ON true
    UNION ALL SELECT 'day', local_date::VARCHAR, total FROM taken
    UNION ALL SELECT 'hour', n::VARCHAR, total FROM range(24) AS r(n) LEFT JOIN taken ON hour(local_at) = n
    UNION ALL SELECT 'weekday', n::VARCHAR, total FROM range(7) AS r(n) LEFT JOIN taken ON dayofweek(local_at) = n
    UNION ALL SELECT 'payment', coalesce(payment_method, 'unknown'), total FROM taken
    UNION ALL SELECT 'order_type', order_type, total FROM taken
)
GROUP BY ALL
