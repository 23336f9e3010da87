-- uses: imported_orders, tree_items
SELECT store_id, source_order_id, source_customer_id, status, order_type, channel, subtotal, delivery_fee,
       discount, total, payment_method, coupon, created_at, completed_at, cancel_reason,
       (SELECT count(*) FROM tree_items i WHERE i.event_id = o.event_id) AS item_rows,
       (SELECT coalesce(sum(len(options)), 0)::BIGINT FROM tree_items i WHERE i.event_id = o.event_id) AS addon_rows
FROM imported_orders o
