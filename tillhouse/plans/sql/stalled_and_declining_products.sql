-- uses: sold_items
WITH products AS (
    SELECT product, max(item_name) AS display_name, sum(quantity)::BIGINT AS qty_56d,
           coalesce(sum(quantity) FILTER (age <= 14), 0)::BIGINT AS recent_qty,
           coalesce(sum(quantity) FILTER (age > 14 AND age <= 28), 0)::BIGINT AS prior_qty,
           floor(min(age))::INTEGER AS idle_days
    FROM sold_items WHERE age <= 56 AND NOT is_hidden GROUP BY product HAVING qty_56d >= 8
)
SELECT product, display_name,
       CASE WHEN idle_days >= 10 THEN 'stalled'
            WHEN prior_qty >= 5 AND recent_qty < 0.6 * prior_qty THEN 'declining' END AS flag,
       qty_56d, recent_qty, prior_qty, idle_days,
       if(flag = 'declining', round_even(100 * (prior_qty - recent_qty) / prior_qty, 0)::INTEGER, NULL) AS drop_pct
FROM products WHERE flag IS NOT NULL
