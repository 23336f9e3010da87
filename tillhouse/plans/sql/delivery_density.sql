-- uses: recent_deliveries
SELECT ((floor(lat * 500) + 0.5) * 0.002)::DECIMAL(10, 7) AS lat,
       ((floor(lng * 500) + 0.5) * 0.002)::DECIMAL(10, 7) AS lng,
       count(*) AS orders, sum(total)::DECIMAL(22, 2) AS revenue, count(DISTINCT customer_id) AS customers
FROM recent_deliveries d WHERE d.lat IS NOT NULL AND d.lng IS NOT NULL GROUP BY 1, 2
