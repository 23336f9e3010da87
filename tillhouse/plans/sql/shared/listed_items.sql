-- uses: checked_events
-- The undeleted items of every sound feed B item list; is_first_list marks each order's first that has any.
SELECT event_id, store_id, source_order_id, item_position::INTEGER AS item_position,
       left(line ->> '$.id_sale_item', 50) AS source_item_id,
       left(line ->> '$.desc_sale_item', 150) AS item_name,
       coalesce(nullif((line ->> '$.quantity')::INTEGER, 0), 1) AS quantity,
       coalesce(line ->> '$.unit_price', '0')::DECIMAL(12, 2) AS unit_price,
       (quantity * unit_price)::DECIMAL(22, 2) AS total,
       line -> '$.choices[*]' AS choices,
       arrival = min(arrival) OVER (PARTITION BY store_id, source_order_id) AS is_first_list
FROM (
    SELECT *, generate_subscripts(doc -> '$.items[*]', 1) - 1 AS item_position, unnest(doc -> '$.items[*]') AS line
    FROM checked_events WHERE reason IS NULL AND feed = 'pos_items'
)
WHERE (line ->> '$.deleted') IS DISTINCT FROM 'S'
