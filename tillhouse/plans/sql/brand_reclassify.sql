WITH winners AS (
    SELECT order_id, maps_to, match_text
    FROM order_items JOIN lookup_rules ON kind = 'brand' AND lower(item_name) LIKE lower(match_text) ESCAPE '\'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY length(match_text) DESC, match_text) = 1
)
SELECT order_id, coalesce(maps_to, s.brand) AS brand, match_text AS matched_pattern,
       coalesce(maps_to, s.brand) IS DISTINCT FROM o.brand AS changed
FROM food_orders o LEFT JOIN winners USING (order_id) LEFT JOIN stores s USING (store_id)
