-- uses: address_regions
SELECT order_id, region, matched_pattern FROM food_orders LEFT JOIN address_regions USING (address_text)
