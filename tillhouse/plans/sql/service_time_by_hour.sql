-- uses: past_orders
SELECT hour(local_at)::INTEGER AS local_hour, count(*) AS orders,
       median(minutes)::DECIMAL(30, 10)::INTEGER AS median_minutes
FROM past_orders WHERE is_measurable AND age <= 60 GROUP BY 1 HAVING orders >= 5
