-- uses: parsed_posts, past_orders, named_items
WITH writes AS (
    SELECT subject AS product, amount AS cost, TIMESTAMPTZ '0001-01-01 00:00:00Z' AS since, 0 AS arrival, 0 AS place
    FROM shop_settings WHERE kind = 'product_cost'
    UNION ALL
    SELECT lower(name), TRY_CAST(round(posted, 2) AS DECIMAL(13, 3)) AS cost, received_at, arrival, 0
    FROM parsed_posts WHERE route = 'product_cost' AND name <> '' AND posted >= 0 AND cost IS NOT NULL
    UNION ALL
    SELECT entry ->> '$.name' AS product, TRY_CAST(entry ->> '$.amount' AS DECIMAL(12, 2)) AS cost,
           received_at, arrival, place
    FROM (
        SELECT *, unnest(doc -> '$.rows[*]') AS entry, generate_subscripts(doc -> '$.rows[*]', 1) AS place
        FROM parsed_posts WHERE route = 'cost_import'
    )
    WHERE product IS NOT NULL AND cost IS NOT NULL
), costs AS (
    FROM writes QUALIFY row_number() OVER (PARTITION BY product, since ORDER BY arrival DESC, place DESC) = 1
), sales AS (
    SELECT product, quantity, i.total, created_at, local_date, TIMESTAMPTZ '2024-07-18 00:30:00Z' AS today
    FROM named_items i JOIN past_orders USING (order_id) WHERE is_valid
)
SELECT date_trunc('month', local_date)::DATE AS month_start, s.product, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(total), 0)::DECIMAL(22, 2) AS revenue,
       round(coalesce(sum(quantity * past.cost::DECIMAL(25, 3)), 0), 2)::DECIMAL(22, 2) AS cogs_then,
       coalesce(sum(quantity) FILTER (past.cost IS NULL), 0)::BIGINT AS uncosted_units,
       round(coalesce(sum(quantity * present.cost::DECIMAL(25, 3)), 0), 2)::DECIMAL(22, 2) AS cogs_now
FROM sales s
ASOF LEFT JOIN costs past ON past.product = s.product AND past.since <= created_at
ASOF LEFT JOIN costs present ON present.product = s.product AND present.since <= today
GROUP BY ALL
