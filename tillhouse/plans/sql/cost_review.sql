-- uses: sold_items
SELECT 'uncosted' AS section, row_number() OVER (ORDER BY qty DESC, spelling)::INTEGER AS rank, display_name, qty
FROM (
    SELECT spelling, max(item_name) AS display_name, coalesce(sum(quantity), 0)::BIGINT AS qty
    FROM sold_items WHERE age <= 30 AND product_cost IS NULL GROUP BY spelling
)
QUALIFY rank <= 10
UNION ALL
SELECT 'stale', 1, NULL, count(*) FROM shop_settings
WHERE kind = 'product_cost' AND updated_at < TIMESTAMPTZ '2024-05-19 00:30:00Z'
