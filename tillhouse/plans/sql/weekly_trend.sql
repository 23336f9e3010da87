-- uses: past_orders
SELECT date_trunc('week', local_date)::DATE AS week_start, count(*) AS orders, sum(total)::DECIMAL(22, 2) AS revenue
FROM past_orders WHERE is_valid AND age <= 84 GROUP BY ALL
