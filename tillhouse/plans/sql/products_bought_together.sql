-- uses: named_items, past_orders
WITH baskets AS (
    SELECT DISTINCT order_id, product FROM named_items JOIN past_orders USING (order_id)
    WHERE is_valid AND quantity > 0 AND category IS DISTINCT FROM 'combo' AND NOT is_hidden AND product <> ''
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM baskets
), pairs AS (
    SELECT a.product, b.product AS partner, count(*) AS together, a.orders AS product_orders, b.orders AS partner_orders
    FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product <> b.product GROUP BY ALL
)
SELECT *, together / product_orders AS confidence,
       confidence * (SELECT count(DISTINCT order_id) FROM baskets) / partner_orders AS lift
FROM pairs WHERE together >= 5
