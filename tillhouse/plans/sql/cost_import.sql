-- uses: parsed_posts
SELECT product, cost, updated_at
FROM (
    SELECT subject AS product, amount AS cost, updated_at, 0 AS arrival, 0 AS place
    FROM shop_settings WHERE kind = 'product_cost'
    UNION ALL
    SELECT entry ->> '$.name' AS product, TRY_CAST(entry ->> '$.amount' AS DECIMAL(12, 2)) AS cost,
           received_at, arrival, place
    FROM (
        SELECT *, unnest(doc -> '$.rows[*]') AS entry, generate_subscripts(doc -> '$.rows[*]', 1) AS place
        FROM parsed_posts WHERE route = 'cost_import'
    )
    WHERE product IS NOT NULL AND cost IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY product ORDER BY arrival DESC, place DESC) = 1
