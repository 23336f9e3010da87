-- uses: past_orders, site_scopes
SELECT scope AS site, count(order_id) AS orders, count(*) FILTER (is_measurable) AS measurable,
       (100 * measurable / greatest(orders, 1))::DECIMAL(30, 8)::INTEGER AS pct, pct < 70 AS is_low
FROM site_scopes LEFT JOIN past_orders ON (scope IS NULL OR scope = site) AND is_valid AND age <= 60
GROUP BY scope
