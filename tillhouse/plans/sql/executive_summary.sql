-- uses: order_costs, cogs_estimate, top_region_share, menu_engineering_report, customer_kpis
WITH recent AS (
    SELECT coalesce(avg(total), 0)::DECIMAL(30, 8)::DECIMAL(12, 2) AS ticket,
           (count(*) / greatest(count(DISTINCT local_date), 1))::DECIMAL(30, 8)::DECIMAL(18, 1) AS orders_per_day,
           sum(total) AS revenue, sum(total - commission - tax - delivery) AS before_goods
    FROM order_costs WHERE age <= 90
), best_seller AS (
    SELECT first(display_name ORDER BY qty DESC, product) AS top_product, coalesce(max(qty), 0) AS top_qty
    FROM menu_engineering_report
)
SELECT ticket, orders_per_day,
       if(revenue > 0, 100 * (before_goods - cogs) / revenue, 0)::DECIMAL(30, 8)::DECIMAL(18, 1) AS margin_pct,
       coverage_pct, top_region, top_region_pct, top_product, top_qty, customers, repeat_pct, mean_spend
FROM recent, best_seller, cogs_estimate, top_region_share, customer_kpis
WHERE brand IS NULL AND site IS NULL AND channel IS NULL
