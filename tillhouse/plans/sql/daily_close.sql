-- uses: past_orders, sold_items, sales_by_period
WITH history AS (
    SELECT coalesce(median(n), 0) AS typical
    FROM (
        SELECT count(*) AS n FROM past_orders
        WHERE is_valid AND DATE '2024-07-17' - local_date IN (7, 14, 21, 28, 35, 42, 49, 56) GROUP BY local_date
    )
), best_sellers AS (
    SELECT coalesce(string_agg(item_name || ' (' || n || ')', ', ' ORDER BY n DESC, item_name), '') AS top3
    FROM (
        SELECT item_name, coalesce(sum(quantity), 0) AS n FROM sold_items
        WHERE local_date = DATE '2024-07-17' AND item_name IS NOT NULL GROUP BY ALL ORDER BY n DESC, item_name LIMIT 3
    )
)
SELECT orders, revenue, ticket, canceled, typical, 100 * (orders - typical) / nullif(typical, 0) AS delta_pct, top3
FROM sales_by_period, history, best_sellers WHERE period = 'today'
