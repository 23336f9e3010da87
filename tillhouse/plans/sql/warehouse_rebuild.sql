-- uses: order_versions, tree_items, listed_items, newest_addresses
WITH decided AS (
    SELECT *, first_value(created_at) OVER (PARTITION BY store_id, source_order_id ORDER BY arrival) AS first_created_at
    FROM order_versions
    QUALIFY row_number() OVER (
        PARTITION BY store_id, source_order_id ORDER BY CASE WHEN feed = 'backfill' THEN arrival ELSE -arrival END
    ) = 1
), items AS (
    SELECT d.event_id, item_name FROM decided d JOIN tree_items USING (event_id)
    UNION ALL
    SELECT d.event_id, item_name FROM decided d JOIN listed_items USING (store_id, source_order_id)
    WHERE feed = 'pos_sale' AND is_first_list
), brands AS (
    SELECT event_id, first(maps_to ORDER BY length(match_text) DESC, match_text) AS brand
    FROM items JOIN lookup_rules ON kind = 'brand' AND lower(item_name) LIKE lower(match_text) ESCAPE '\' GROUP BY ALL
), regions AS (
    SELECT store_id, source_order_id, first(maps_to ORDER BY length(match_text) DESC, match_text) AS region
    FROM newest_addresses
    JOIN lookup_rules ON kind = 'region' AND lower(address_text) LIKE lower(match_text) ESCAPE '\' GROUP BY ALL
)
SELECT store_id, source_order_id, first_created_at AS created_at, status, total,
       (SELECT count(*) FROM items i WHERE i.event_id = d.event_id) AS item_rows,
       coalesce(b.brand, s.brand) AS brand, region
FROM decided d JOIN stores s USING (store_id)
LEFT JOIN brands b USING (event_id) LEFT JOIN regions USING (store_id, source_order_id)
