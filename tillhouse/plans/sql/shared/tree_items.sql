-- uses: checked_events
-- The items of every sound feed A event, at any depth.
WITH RECURSIVE nodes AS (
    SELECT event_id, store_id, source_order_id, NULL::VARCHAR AS item_path, -1 AS depth, doc AS node
    FROM checked_events WHERE reason IS NULL AND is_feed_a
    UNION ALL
    SELECT event_id, store_id, source_order_id,
           concat_ws('.', item_path, generate_subscripts(node -> '$.items[*]', 1) - 1), depth + 1,
           unnest(node -> '$.items[*]')
    FROM nodes
)
SELECT event_id, item_path, depth, store_id, source_order_id,
       node ->> '$.item_id' AS source_item_id, node ->> '$.name' AS item_name, node ->> '$.kind' AS category,
       (node ->> '$.quantity')::INTEGER AS quantity,
       (node ->> '$.unit_price')::DECIMAL(12, 2) AS unit_price,
       (node ->> '$.total_price')::DECIMAL(12, 2) AS total,
       node -> '$.options[*]' AS options
FROM nodes WHERE depth >= 0
