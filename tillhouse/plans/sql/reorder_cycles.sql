-- uses: past_orders
WITH gaps AS (
    SELECT row_number() OVER history AS order_no,
           (epoch_us(created_at) - lag(epoch_us(created_at)) OVER history) / 86400e6 AS gap
    FROM past_orders WHERE is_valid AND customer_id IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY created_at, order_id)
)
SELECT order_no::INTEGER AS order_no, count(*) AS customers, avg(gap)::DECIMAL(30, 8)::DECIMAL(18, 1) AS mean_days,
       (SELECT avg(gap)::DECIMAL(30, 8)::DECIMAL(18, 1) FROM gaps) AS overall_mean_days
FROM gaps WHERE order_no BETWEEN 2 AND 8 GROUP BY 1
