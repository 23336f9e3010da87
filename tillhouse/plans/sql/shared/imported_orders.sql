-- uses: order_versions
-- The first history event of each unstored order made in the last 360 days.
SELECT * FROM order_versions ANTI JOIN food_orders USING (store_id, source_order_id)
WHERE feed = 'backfill'
  AND created_at BETWEEN TIMESTAMPTZ '2023-07-24 00:30:00Z' AND TIMESTAMPTZ '2024-07-18 00:30:00Z'
QUALIFY arrival = min(arrival) OVER (PARTITION BY store_id, source_order_id)
