-- uses: sold_items, brand_scopes
WITH sums AS (
    SELECT scope, coalesce(sum(total), 0) AS sold, coalesce(sum(total) FILTER (product_cost IS NOT NULL), 0) AS costed,
           coalesce(sum(quantity * product_cost), 0) AS known_cost
    FROM brand_scopes LEFT JOIN sold_items ON (scope IS NULL OR scope = brand) AND age <= 90 GROUP BY scope
)
SELECT scope AS brand, sold::DECIMAL(22, 2) AS item_revenue, costed::DECIMAL(22, 2) AS mapped_revenue,
       known_cost::DECIMAL(22, 2) AS mapped_cogs,
       if(costed > 0, known_cost * sold / costed, known_cost)::DECIMAL(30, 7)::DECIMAL(22, 2) AS cogs,
       if(sold > 0, 100 * costed / sold, 0) AS coverage_pct
FROM sums
