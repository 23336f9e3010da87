-- uses: order_versions, stored_orders
WITH versions AS (
    SELECT *, 0 AS arrival FROM stored_orders
    UNION ALL BY NAME
    SELECT *, store_site AS site FROM order_versions WHERE feed = 'pos_sale'
)
SELECT store_id, source_order_id, source_customer_id, first_value(status) OVER newest_first AS status,
       order_type, channel, subtotal, delivery_fee, discount, first_value(total) OVER newest_first AS total,
       payment_method, coupon, created_at, first_value(completed_at) OVER newest_first AS completed_at,
       cancel_reason, site, neighborhood
FROM versions
WINDOW newest_first AS (PARTITION BY store_id, source_order_id ORDER BY arrival DESC)
QUALIFY lead(arrival) OVER newest_first IS NULL
