SELECT order_id, new_site AS site, old_site IS NULL AND new_site IS NOT NULL AS filled
FROM (
    SELECT order_id, o.site AS old_site,
           CASE WHEN o.site IS NULL AND platform = 'feed_a' THEN if(o.brand = 'Zunga', 'Zunga', s.site)
                ELSE o.site END AS new_site
    FROM food_orders o LEFT JOIN stores s USING (store_id)
)
