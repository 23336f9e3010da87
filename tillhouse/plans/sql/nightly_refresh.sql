-- uses: order_versions, imported_orders, tree_items, listed_items, stored_items, settings_upsert
WITH versions AS (
    SELECT *, 0 AS stage, 0 AS arrival FROM food_orders
    UNION ALL BY NAME SELECT *, 1 AS stage FROM imported_orders
    UNION ALL BY NAME SELECT *, 2 AS stage FROM order_versions WHERE feed = 'polling'
    UNION ALL BY NAME SELECT *, 3 AS stage FROM order_versions WHERE feed = 'pos_sale'
), merged AS (
    SELECT store_id, source_order_id,
           first(created_at ORDER BY stage, arrival) AS created_at,
           last(status ORDER BY stage, arrival) AS status,
           last(total ORDER BY stage, arrival) AS total,
           first(channel ORDER BY CASE WHEN stage = 2 THEN -arrival ELSE arrival END
                                  + CASE WHEN stage = 3 THEN 1e12 ELSE 0 END) AS channel,
           last(event_id ORDER BY stage, arrival) FILTER (stage IN (1, 2)) AS tree_event
    FROM versions GROUP BY ALL
), after_feed_a AS (
    SELECT store_id, source_order_id, item_name FROM tree_items WHERE event_id IN (SELECT tree_event FROM merged)
    UNION ALL
    SELECT store_id, source_order_id, item_name FROM stored_items JOIN merged USING (store_id, source_order_id)
    WHERE tree_event IS NULL
), items AS (
    FROM after_feed_a
    UNION ALL
    SELECT store_id, source_order_id, item_name
    FROM listed_items ANTI JOIN after_feed_a USING (store_id, source_order_id) WHERE is_first_list
), brands AS (
    SELECT store_id, source_order_id, first(maps_to ORDER BY length(match_text) DESC, match_text) AS brand
    FROM items JOIN lookup_rules ON kind = 'brand' AND lower(item_name) LIKE lower(match_text) ESCAPE '\' GROUP BY ALL
)
SELECT (created_at AT TIME ZONE 'America/Sao_Paulo')::DATE AS order_date, coalesce(b.brand, s.brand) AS brand,
       count(*) FILTER (status <> 'canceled') AS orders,
       count(*) FILTER (status = 'canceled') AS canceled,
       coalesce(sum(n) FILTER (status <> 'canceled'), 0)::BIGINT AS item_rows,
       coalesce(sum(total) FILTER (status <> 'canceled'), 0)::DECIMAL(22, 2) AS revenue,
       (coalesce(sum(total * fee.amount) FILTER (status <> 'canceled'), 0) * 0.01)::DECIMAL(22, 2) AS commission
FROM merged
LEFT JOIN brands b USING (store_id, source_order_id)
LEFT JOIN (SELECT store_id, source_order_id, count(*) AS n FROM items GROUP BY ALL) USING (store_id, source_order_id)
LEFT JOIN stores s USING (store_id)
LEFT JOIN settings_upsert fee ON fee.kind = 'channel_fee' AND fee.subject = channel
WHERE created_at <= TIMESTAMPTZ '2024-07-18 00:30:00Z'
GROUP BY 1, 2
