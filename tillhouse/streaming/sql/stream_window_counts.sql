-- uses: live_orders
WITH placed AS (
    SELECT store_id, created_at AT TIME ZONE 'America/Sao_Paulo' AS local_at FROM live_orders WHERE created_at IS NOT NULL
)
SELECT window_kind, local_start AT TIME ZONE 'America/Sao_Paulo' AS window_start, store_id, count(*) AS orders
FROM (
    SELECT 'day' AS window_kind, local_at::DATE::TIMESTAMP AS local_start, store_id FROM placed
    UNION ALL SELECT 'hour', date_trunc('hour', local_at), store_id FROM placed
    UNION ALL SELECT 'sliding', time_bucket(INTERVAL 15 MINUTE, local_at) - to_minutes(unnest([0, 15, 30, 45])), store_id
              FROM placed
)
GROUP BY ALL
