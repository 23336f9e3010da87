-- uses: order_versions, stored_orders
WITH versions AS (
    SELECT *, 0 AS arrival FROM stored_orders
    UNION ALL BY NAME
    SELECT *, store_site AS site FROM order_versions WHERE feed = 'polling'
)
SELECT store_id, source_order_id, first_value(source_customer_id) OVER history AS source_customer_id,
       status, order_type, channel, subtotal, delivery_fee, discount, total, payment_method, coupon,
       first_value(created_at) OVER history AS created_at, completed_at, cancel_reason,
       first_value(site) OVER history AS site
FROM versions
WINDOW history AS (PARTITION BY store_id, source_order_id ORDER BY arrival)
QUALIFY lead(arrival) OVER history IS NULL
