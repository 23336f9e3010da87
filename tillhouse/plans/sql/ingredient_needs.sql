-- uses: sold_items, rolling_trend
SELECT ingredient, uom,
       (sum(coalesce(i.quantity, 0) * r.quantity) / 4 * factor)::DECIMAL(30, 8)::DECIMAL(22, 2) AS need,
       if(uom = 'kg', need * 1.15, ceil(need * 1.15))::DECIMAL(22, 2) AS need_with_slack
FROM sold_items i JOIN recipes r USING (product), rolling_trend
WHERE age <= 28 GROUP BY ingredient, uom, factor
