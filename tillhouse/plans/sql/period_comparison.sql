-- uses: past_orders, brand_scopes
SELECT scope AS brand,
       count(*) FILTER (is_valid AND is_current) AS orders,
       coalesce(sum(total) FILTER (is_valid AND is_current), 0)::DECIMAL(22, 2) AS revenue,
       (revenue / greatest(orders, 1))::DECIMAL(30, 8)::DECIMAL(12, 2) AS ticket,
       count(*) FILTER (is_canceled AND is_current) AS canceled,
       count(*) FILTER (is_valid AND is_other) AS other_orders,
       coalesce(sum(total) FILTER (is_valid AND is_other), 0)::DECIMAL(22, 2) AS other_revenue,
       (other_revenue / greatest(other_orders, 1))::DECIMAL(30, 8)::DECIMAL(12, 2) AS other_ticket,
       count(*) FILTER (is_canceled AND is_other) AS other_canceled,
       (100 * (revenue - other_revenue) / nullif(other_revenue, 0))::DECIMAL(30, 8)::DECIMAL(18, 1) AS revenue_delta_pct,
       (100 * (orders - other_orders) / nullif(other_orders, 0))::DECIMAL(30, 8)::DECIMAL(18, 1) AS orders_delta_pct
FROM brand_scopes LEFT JOIN (
    SELECT *, local_date >= DATE '2024-06-18' AS is_current,
           local_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AS is_other
    FROM past_orders
) ON scope IS NULL OR scope = brand
GROUP BY scope
