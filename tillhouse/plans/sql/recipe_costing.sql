-- uses: recipe_book_build, sold_items
WITH costed AS (
    SELECT product, count(*) AS recipe_lines, count(*) - count(amount) AS uncosted_lines,
           round(sum(quantity * amount::DECIMAL(25, 3)), 2)::DECIMAL(22, 2) AS added_up
    FROM recipe_book_build LEFT JOIN shop_settings ON kind = 'ingredient_cost' AND subject = ingredient GROUP BY ALL
), sold AS (
    SELECT product, sum(quantity) AS qty FROM sold_items WHERE age <= 90 GROUP BY ALL
)
SELECT product, recipe_lines, uncosted_lines, if(uncosted_lines = 0 AND added_up > 0, added_up, NULL) AS recipe_cost,
       amount AS entered_cost, coalesce(qty, 0)::BIGINT AS units,
       round(units * (recipe_cost - entered_cost), 2)::DECIMAL(22, 2) AS cogs_gap
FROM costed LEFT JOIN sold USING (product) LEFT JOIN shop_settings ON kind = 'product_cost' AND subject = product
