-- uses: order_versions, listed_items, stored_items
WITH reloaded AS (
    SELECT * FROM order_versions
    WHERE feed = 'pos_sale'
      AND (created_at AT TIME ZONE 'America/Sao_Paulo')::DATE BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
    QUALIFY arrival = max(arrival) OVER (PARTITION BY store_id, source_order_id)
), kept AS (
    SELECT store_id, source_order_id, count(*) AS n, coalesce(sum(total), 0) AS amount FROM stored_items GROUP BY ALL
), loaded AS (
    SELECT store_id, source_order_id, count(*) AS n, sum(total) AS amount
    FROM listed_items WHERE is_first_list GROUP BY ALL
)
SELECT store_id, source_order_id, o.order_id IS NULL AS is_new, r.status, r.total, r.completed_at,
       CASE WHEN kept.n > 0 THEN 'stored' WHEN loaded.n > 0 THEN 'loaded' ELSE 'none' END AS items_from,
       coalesce(kept.n, loaded.n, 0) AS item_rows,
       coalesce(kept.amount, loaded.amount, 0)::DECIMAL(22, 2) AS item_total
FROM reloaded r
LEFT JOIN food_orders o USING (store_id, source_order_id)
LEFT JOIN kept USING (store_id, source_order_id)
LEFT JOIN loaded USING (store_id, source_order_id)
