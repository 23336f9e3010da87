-- uses: address_regions
SELECT dimension, label, row_count, revenue::DECIMAL(22, 2) AS revenue
FROM (
    SELECT 'brand' AS dimension, brand AS label, count(*) AS row_count, sum(total) AS revenue FROM food_orders GROUP BY 2
    UNION ALL SELECT 'site', site, count(*), sum(total) FROM food_orders GROUP BY 2
    UNION ALL SELECT 'neighborhood', neighborhood, count(*), sum(total)
              FROM food_orders WHERE order_type = 'delivery' GROUP BY 2
    UNION ALL SELECT 'region', region, count(*), sum(total)
              FROM food_orders LEFT JOIN address_regions USING (address_text) WHERE order_type = 'delivery' GROUP BY 2
    UNION ALL SELECT 'catalog', 'product_costs', count(*), NULL FROM shop_settings WHERE kind = 'product_cost'
    UNION ALL SELECT 'catalog', 'recipe_products', count(DISTINCT product), NULL FROM recipes
    UNION ALL SELECT 'catalog', 'recipe_lines', count(*), NULL FROM recipes
    UNION ALL SELECT 'catalog', 'supplier_links', count(*), NULL FROM lookup_rules WHERE kind = 'ingredient_supplier'
)
