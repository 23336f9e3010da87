-- Items with their spelling and product, and whether that product is hidden.
SELECT i.*, lower(trim(item_name, ' ')) AS spelling, coalesce(a.maps_to, spelling) AS product,
       a.maps_to IS NOT NULL AS aliased, x.subject IS NOT NULL AS is_hidden
FROM order_items i
LEFT JOIN lookup_rules a ON a.kind = 'alias' AND a.match_text = lower(trim(item_name, ' '))
LEFT JOIN shop_settings x ON x.kind = 'exclusion' AND x.subject = coalesce(a.maps_to, lower(trim(item_name, ' ')))
