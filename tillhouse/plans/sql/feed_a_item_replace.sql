-- uses: live_orders, tree_items, stored_items
WITH polled AS (
    SELECT store_id, source_order_id, last_poll FROM live_orders WHERE last_poll IS NOT NULL
), items AS (
    SELECT store_id, source_order_id, quantity, total, len(options) AS addons
    FROM tree_items WHERE event_id IN (SELECT last_poll FROM polled)
    UNION ALL
    SELECT store_id, source_order_id, quantity, total, len(addons)
    FROM stored_items ANTI JOIN polled USING (store_id, source_order_id)
)
SELECT store_id, source_order_id, last_poll IS NOT NULL AS replaced, count(i.store_id) AS item_rows,
       coalesce(sum(i.quantity), 0)::BIGINT AS units, coalesce(sum(i.total), 0)::DECIMAL(22, 2) AS item_total,
       coalesce(sum(i.addons), 0)::BIGINT AS addon_rows
FROM (SELECT store_id, source_order_id, last_poll FROM food_orders FULL JOIN polled USING (store_id, source_order_id))
LEFT JOIN items i USING (store_id, source_order_id)
GROUP BY ALL
