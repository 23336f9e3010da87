-- uses: order_versions, listed_items, stored_items
WITH known AS (
    SELECT store_id, source_order_id FROM food_orders
    UNION SELECT store_id, source_order_id FROM order_versions WHERE feed = 'pos_sale'
)
SELECT store_id, source_order_id, item_position, source_item_id, item_name, quantity, unit_price, total
FROM listed_items
SEMI JOIN known USING (store_id, source_order_id)
ANTI JOIN stored_items USING (store_id, source_order_id)
WHERE is_first_list
