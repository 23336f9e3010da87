-- uses: checked_events
WITH asked AS (
    SELECT DISTINCT store_id, source_order_id FROM checked_events
    WHERE reason IS NULL AND received_at BETWEEN TIMESTAMPTZ '2024-07-17 03:00:00Z' AND TIMESTAMPTZ '2024-07-18 00:30:00Z'
), lines AS (
    SELECT order_id, count(*) AS item_rows, sum(total) AS item_total, sum(len(addons)) AS addon_rows
    FROM order_items GROUP BY ALL
), cards AS (
    SELECT o.store_id, source_order_id, order_id, status, total, created_at, completed_at, customer_name,
           coalesce(item_rows, 0) AS item_rows, coalesce(item_total, 0)::DECIMAL(22, 2) AS item_total,
           coalesce(addon_rows, 0)::BIGINT AS addon_rows
    FROM food_orders o LEFT JOIN diners USING (customer_id) LEFT JOIN lines USING (order_id)
    QUALIFY order_id = min(order_id) OVER (PARTITION BY o.store_id, source_order_id)
)
SELECT *, order_id IS NOT NULL AS found FROM asked LEFT JOIN cards USING (store_id, source_order_id)
