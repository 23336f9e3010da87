-- uses: sold_items
WITH products AS (
    SELECT product, max(item_name) AS display_name, sum(quantity)::BIGINT AS qty,
           coalesce(sum(total), 0)::DECIMAL(22, 2) AS revenue,
           (revenue / qty)::DECIMAL(30, 8)::DECIMAL(22, 2) AS mean_price, product_cost AS cost,
           (mean_price - product_cost)::DECIMAL(23, 3) AS margin, (margin * qty::INTEGER)::DECIMAL(22, 2) AS profit,
           CASE WHEN product_cost IS NULL THEN NULL WHEN mean_price > 0 THEN 100 * margin / mean_price ELSE 0 END AS margin_pct
    FROM sold_items WHERE age <= 90 AND NOT is_hidden GROUP BY product, product_cost HAVING qty > 0
), medians AS (
    SELECT count(*) AS costed, median(qty) AS mid_qty, median(margin::DECIMAL(30, 4)) AS mid_margin
    FROM products WHERE cost IS NOT NULL
)
SELECT products.*,
       CASE WHEN cost IS NULL OR costed < 2 THEN NULL
            WHEN qty >= mid_qty THEN if(margin >= mid_margin, 'star', 'plowhorse')
            ELSE if(margin >= mid_margin, 'puzzle', 'dog') END AS quadrant
FROM products, medians
