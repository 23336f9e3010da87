-- uses: recent_deliveries
SELECT order_id, created_at, lat, lng, total FROM recent_deliveries
WHERE lat IS NOT NULL AND lng IS NOT NULL ORDER BY created_at DESC, order_id LIMIT 3000
