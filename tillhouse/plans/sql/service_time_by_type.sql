-- uses: past_orders
SELECT order_type, count(*) AS orders, quantile_cont(minutes, 0.5)::DECIMAL(30, 10)::INTEGER AS median_minutes,
       quantile_cont(minutes, 0.9)::DECIMAL(30, 10)::INTEGER AS p90_minutes
FROM past_orders WHERE is_measurable AND age <= 60 GROUP BY order_type
