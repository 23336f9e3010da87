-- uses: past_orders
SELECT store_id, coalesce(nullif(trim(cancel_reason, ' '), ''), 'unknown') AS reason, count(*) AS orders
FROM past_orders WHERE is_canceled AND age <= 30
GROUP BY GROUPING SETS ((store_id, reason), (reason))
