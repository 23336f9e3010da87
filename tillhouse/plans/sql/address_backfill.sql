-- uses: newest_addresses
SELECT order_id, true AS refreshed, a.neighborhood, a.lat, a.lng, a.address_text
FROM food_orders JOIN newest_addresses a USING (store_id, source_order_id)
UNION ALL
SELECT order_id, false, neighborhood, lat, lng, address_text
FROM food_orders ANTI JOIN newest_addresses USING (store_id, source_order_id)
