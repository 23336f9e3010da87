-- uses: recent_deliveries, site_scopes
WITH regions AS (
    SELECT scope, region, count(order_id) AS n
    FROM site_scopes LEFT JOIN recent_deliveries ON scope IS NULL OR scope = site GROUP BY scope, region
)
SELECT scope AS site, first(region ORDER BY n DESC, region) FILTER (region IS NOT NULL) AS top_region,
       coalesce(100 * max(n) FILTER (region IS NOT NULL) / sum(n), 0)::DECIMAL(30, 8)::DECIMAL(18, 1) AS top_region_pct
FROM regions GROUP BY scope
