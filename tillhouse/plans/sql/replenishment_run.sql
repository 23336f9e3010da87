-- uses: sold_items, rolling_trend, ingredient_facts, recipe_book_build, payables_schedule
WITH needs AS (
    SELECT ingredient, sum(coalesce(i.quantity, 0) * r.quantity) * factor / 28 * 36 AS need
    FROM sold_items i JOIN recipe_book_build r USING (product), rolling_trend
    WHERE age <= 28 AND category IS DISTINCT FROM 'combo' GROUP BY ingredient, uom, factor
), lines AS (
    SELECT *, if(on_hand IS NULL, need, greatest(need - on_hand, 0))::DECIMAL(30, 8)::DECIMAL(22, 2) AS buy
    FROM needs LEFT JOIN ingredient_facts USING (ingredient)
), purchases AS (
    SELECT supplier_name, count(*) AS order_lines, count(*) - count(unit_cost) AS uncosted_lines,
           coalesce(sum(buy * unit_cost), 0)::DECIMAL(22, 2) AS amount
    FROM lines WHERE buy > 0 GROUP BY supplier_name
)
SELECT p.*, delivery_date, due_date, p.amount > s.amount AS over_budget
FROM purchases p LEFT JOIN payables_schedule s USING (supplier_name)
