-- uses: order_costs, site_scopes
WITH sums AS (
    SELECT scope, count(order_id) AS orders, coalesce(sum(total), 0) AS revenue,
           coalesce(sum(total - commission - tax - delivery)
               - sum(mapped_cogs) * if(sum(mapped_revenue) > 0, sum(item_revenue) / sum(mapped_revenue), 1), 0) AS earned,
           if(sum(item_revenue) > 0, 100 * sum(mapped_revenue) / sum(item_revenue), 0) AS coverage_pct,
           coalesce(sum(total) FILTER (channel IS NOT NULL AND fee.amount IS NULL), 0) AS unconfigured
    FROM site_scopes
    LEFT JOIN order_costs ON (scope IS NULL OR scope = site) AND local_date >= DATE '2024-07-01'
    LEFT JOIN shop_settings fee ON kind = 'channel_fee' AND subject = channel
    GROUP BY scope
)
SELECT scope AS site, orders, revenue::DECIMAL(22, 2) AS revenue, earned::DECIMAL(30, 7)::DECIMAL(22, 2) AS profit,
       if(revenue > 0, 100 * earned / revenue, 0) AS margin_pct, coverage_pct,
       unconfigured::DECIMAL(22, 2) AS unconfigured_gross, coverage_pct::DECIMAL(30, 8) < 90 AS low_coverage,
       unconfigured > 0 AS missing_fees,
       NOT EXISTS (FROM shop_settings WHERE kind = 'pnl_config' AND subject = 'tax_pct' AND amount <> 0) AS zero_tax
FROM sums
