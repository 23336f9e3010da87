-- uses: sold_items
WITH products AS (
    SELECT product, max(item_name) AS name, coalesce(sum(quantity), 0) AS n,
           coalesce(product IN (SELECT product FROM recipes), false) AS covered
    FROM sold_items WHERE age <= 28 GROUP BY product
)
SELECT coalesce(sum(n), 0)::BIGINT AS units, coalesce(sum(n) FILTER (covered), 0)::BIGINT AS covered_units,
       coalesce(100 * covered_units / nullif(units, 0), 0)::DECIMAL(30, 8)::INTEGER AS pct,
       coalesce(array_to_string(
           (list(name || ' (' || n || ')' ORDER BY n DESC, product) FILTER (NOT covered AND product IS NOT NULL))[:8], ', '
       ), '') AS missing
FROM products
