-- uses: recent_deliveries
WITH areas AS (
    SELECT coalesce(region, nullif(trim(neighborhood, ' '), ''), 'no address') AS area, count(*) AS orders,
           sum(total)::DECIMAL(22, 2) AS revenue, avg(total)::DECIMAL(30, 8)::DECIMAL(12, 2) AS ticket,
           count(DISTINCT customer_id) AS customers, avg(delivery_fee)::DECIMAL(30, 8)::DECIMAL(12, 2) AS mean_fee
    FROM recent_deliveries GROUP BY area ORDER BY orders DESC, area LIMIT 25
), totals AS (
    SELECT count(*) AS all_orders, sum(total)::DECIMAL(22, 2) AS all_revenue, count(neighborhood) AS with_neighborhood
    FROM recent_deliveries
)
SELECT row_number() OVER (ORDER BY orders DESC, area)::INTEGER AS rank, areas.*,
       100 * revenue / greatest(sum(revenue) OVER (), 1) AS share_pct, totals.*
FROM areas, totals
