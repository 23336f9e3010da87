-- uses: live_orders, tree_items, listed_items, stored_items
WITH merged AS (
    SELECT store_id, source_order_id, if(o.order_id IS NULL, l.created_at, o.created_at) AS created_at,
           l.status, l.total, l.completed_at, last_poll
    FROM live_orders l LEFT JOIN food_orders o USING (store_id, source_order_id)
    UNION ALL
    SELECT store_id, source_order_id, created_at, status, total, completed_at, NULL
    FROM food_orders ANTI JOIN live_orders USING (store_id, source_order_id)
), polled AS (
    SELECT event_id AS last_poll, count(*) AS n FROM tree_items GROUP BY ALL
), kept AS (
    SELECT store_id, source_order_id, count(*) AS n FROM stored_items GROUP BY ALL
), listed AS (
    SELECT store_id, source_order_id, count(*) AS n FROM listed_items WHERE is_first_list GROUP BY ALL
)
SELECT store_id, source_order_id, created_at, status, total, completed_at,
       if(last_poll IS NULL, coalesce(kept.n, listed.n, 0), coalesce(polled.n, 0)) AS item_rows
FROM merged
LEFT JOIN polled USING (last_poll)
LEFT JOIN kept USING (store_id, source_order_id)
LEFT JOIN listed USING (store_id, source_order_id)
