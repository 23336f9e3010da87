-- uses: past_orders, site_scopes
SELECT scope AS site, count(*) FILTER (is_current) AS orders,
       coalesce(sum(total) FILTER (is_current), 0)::DECIMAL(22, 2) AS revenue,
       count(*) FILTER (is_prior) AS prior_orders,
       coalesce(sum(total) FILTER (is_prior), 0)::DECIMAL(22, 2) AS prior_revenue,
       100 * (orders - prior_orders) / nullif(prior_orders, 0) AS delta_pct
FROM site_scopes LEFT JOIN (
    SELECT *, local_date >= DATE '2024-07-15' AS is_current, local_date >= DATE '2024-07-08' AND age >= 7 AS is_prior
    FROM past_orders WHERE is_valid
) ON scope IS NULL OR scope = site
GROUP BY scope
