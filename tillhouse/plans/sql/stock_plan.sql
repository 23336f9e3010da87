-- uses: sold_items, rolling_trend, ingredient_facts
WITH usage AS (
    SELECT ingredient, uom, sum(coalesce(i.quantity, 0) * r.quantity) * factor / 28 AS per_day
    FROM sold_items i JOIN recipes r USING (product), rolling_trend
    WHERE age <= 28 GROUP BY ingredient, uom, factor
)
SELECT ingredient, uom, supplier_name, per_day::DECIMAL(30, 8)::DECIMAL(22, 2) AS daily_use,
       (per_day * 36)::DECIMAL(30, 8)::DECIMAL(22, 2) AS need, on_hand,
       if(on_hand IS NULL, per_day * 36, greatest(per_day * 36 - on_hand, 0))::DECIMAL(30, 8)::DECIMAL(22, 2) AS buy,
       unit_cost, (per_day * unit_cost)::DECIMAL(30, 8)::DECIMAL(22, 2) AS daily_cost,
       coalesce(sum(per_day * unit_cost) OVER (), 0)::DECIMAL(30, 8)::DECIMAL(22, 2) AS total_daily_cost,
       count(*) FILTER (unit_cost IS NULL) OVER () AS uncosted
FROM usage LEFT JOIN ingredient_facts USING (ingredient)
