-- The stored items under their order's source key.
SELECT o.store_id, o.source_order_id, i.* FROM order_items i JOIN food_orders o USING (order_id)
