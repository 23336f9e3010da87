-- uses: past_orders, address_regions
-- The valid deliveries of the last 90 days, with their region.
SELECT o.*, nullif(trim(r.region, ' '), '') AS region
FROM past_orders o LEFT JOIN address_regions r USING (address_text)
WHERE is_valid AND order_type = 'delivery' AND age <= 90
