-- uses: parsed_posts
WITH cycles(cycle, cutoff) AS (
    VALUES (1, TIMESTAMPTZ '2024-07-01 03:00:00Z'), (2, '2024-07-17 03:00:00Z'), (3, 'infinity')
), writes AS (
    SELECT *, NULL::BIGINT AS post_id, 0 AS arrival, 0 AS place FROM shop_settings
    UNION ALL
    SELECT route, if(route = 'product_cost', lower(name), name),
           TRY_CAST(if(route = 'stock', round(posted, 3), round(posted, 2)) AS DECIMAL(13, 3)) AS amount,
           received_at, post_id, arrival, 0
    FROM parsed_posts
    WHERE name <> '' AND amount IS NOT NULL AND CASE route
        WHEN 'stock' THEN true
        WHEN 'product_cost' THEN posted >= 0
        WHEN 'ingredient_cost' THEN posted >= 0
        WHEN 'channel_fee' THEN posted BETWEEN 0 AND 60
        WHEN 'pnl_config' THEN posted >= 0 AND name IN ('tax_pct', 'delivery_cost') END
    UNION ALL
    SELECT 'product_cost', entry ->> '$.name' AS product, TRY_CAST(entry ->> '$.amount' AS DECIMAL(12, 2)) AS cost,
           received_at, post_id, arrival, place
    FROM (
        SELECT *, unnest(doc -> '$.rows[*]') AS entry, generate_subscripts(doc -> '$.rows[*]', 1) AS place
        FROM parsed_posts WHERE route = 'cost_import'
    )
    WHERE product IS NOT NULL AND cost IS NOT NULL
    UNION ALL
    SELECT 'exclusion', lower(name), NULL, received_at, post_id, arrival, 0
    FROM parsed_posts WHERE route = 'exclude' AND name <> ''
)
SELECT cycle, kind, subject, amount, updated_at, post_id
FROM cycles JOIN writes w ON post_id IS NULL OR updated_at <= cutoff
WHERE kind <> 'exclusion' OR NOT EXISTS (
    FROM parsed_posts r WHERE route = 'restore' AND lower(name) = subject AND r.arrival > w.arrival AND received_at <= cutoff
)
QUALIFY row_number() OVER (
    PARTITION BY cycle, kind, subject ORDER BY if(kind = 'exclusion', arrival, -arrival), place DESC
) = 1
