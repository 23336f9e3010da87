-- uses: past_orders, named_items
-- The items of valid orders, with their cost by product and by plain spelling.
SELECT i.*, o.store_id, o.brand, o.site, o.local_date, o.age, p.amount AS product_cost, s.amount AS spelling_cost
FROM named_items i JOIN past_orders o USING (order_id)
LEFT JOIN shop_settings p ON p.kind = 'product_cost' AND p.subject = i.product
LEFT JOIN shop_settings s ON s.kind = 'product_cost' AND s.subject = i.spelling
WHERE o.is_valid
