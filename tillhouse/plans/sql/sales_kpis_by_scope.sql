-- uses: past_orders
SELECT brand, site, count(*) FILTER (is_valid) AS orders,
       coalesce(sum(total) FILTER (is_valid), 0)::DECIMAL(22, 2) AS revenue,
       coalesce(avg(total) FILTER (is_valid), 0)::DECIMAL(30, 8)::DECIMAL(12, 2) AS ticket,
       count(*) FILTER (is_canceled) AS canceled, count(*) AS all_orders,
       (100 * canceled / greatest(all_orders, 1))::DECIMAL(30, 8)::DECIMAL(18, 1) AS cancel_pct,
       (orders / 30)::DECIMAL(30, 8)::DECIMAL(18, 1) AS orders_per_day,
       (revenue / 30)::DECIMAL(30, 8)::DECIMAL(22, 2) AS revenue_per_day
FROM past_orders WHERE local_date >= DATE '2024-06-18'
GROUP BY CUBE (brand, site)
HAVING (grouping(brand) = 1 OR brand IS NOT NULL) AND (grouping(site) = 1 OR site IS NOT NULL)
