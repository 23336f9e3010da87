-- uses: tree_items, listed_items
SELECT event_id, item_path, (place - 1)::INTEGER AS addon_position, store_id, source_order_id,
       addon ->> '$.name' AS addon_name, (addon ->> '$.quantity')::INTEGER AS quantity,
       CASE WHEN json_exists(addon, '$.unit_price') THEN addon ->> '$.unit_price'
            ELSE addon ->> '$.total_price' END::DECIMAL(12, 2) AS price
FROM (SELECT *, generate_subscripts(options, 1) AS place, unnest(options) AS addon FROM tree_items)
UNION ALL
SELECT event_id, item_position::VARCHAR, (place - 1)::INTEGER, store_id, source_order_id,
       addon ->> '$.desc_sale_item_choice', 1, coalesce(addon ->> '$.aditional_price', '0')::DECIMAL(12, 2)
FROM (SELECT *, generate_subscripts(choices, 1) AS place, unnest(choices) AS addon FROM listed_items)
WHERE (addon ->> '$.deleted') IS DISTINCT FROM 'S'
