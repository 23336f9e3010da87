-- uses: parsed_posts
SELECT kind, subject, amount, updated_at
FROM (
    SELECT *, 0 AS arrival FROM shop_settings
    UNION ALL
    SELECT route, if(route = 'product_cost', lower(name), name),
           TRY_CAST(if(route = 'stock', round(posted, 3), round(posted, 2)) AS DECIMAL(13, 3)) AS amount,
           received_at, arrival
    FROM parsed_posts
    WHERE name <> '' AND amount IS NOT NULL AND CASE route
        WHEN 'stock' THEN true
        WHEN 'product_cost' THEN posted >= 0
        WHEN 'ingredient_cost' THEN posted >= 0
        WHEN 'channel_fee' THEN posted BETWEEN 0 AND 60
        WHEN 'pnl_config' THEN posted >= 0 AND name IN ('tax_pct', 'delivery_cost') END
)
QUALIFY arrival = max(arrival) OVER (PARTITION BY kind, subject)
