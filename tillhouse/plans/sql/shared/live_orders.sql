-- uses: order_versions
-- Per order with live events: what the first of them fixes, and what the last overwrites.
SELECT store_id, source_order_id,
       first(source_customer_id ORDER BY arrival) AS source_customer_id,
       first(created_at ORDER BY arrival) AS created_at,
       min(arrival) AS first_arrival,
       last(status ORDER BY arrival) AS status,
       last(total ORDER BY arrival) AS total,
       last(completed_at ORDER BY arrival) AS completed_at,
       last(event_id ORDER BY arrival) FILTER (feed = 'polling') AS last_poll
FROM order_versions WHERE feed <> 'backfill' GROUP BY ALL
