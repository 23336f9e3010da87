-- uses: order_versions, tree_items, listed_items, stored_items
WITH cycles(cycle, cutoff) AS (
    VALUES (0, TIMESTAMPTZ '-infinity'), (1, '2024-07-17 03:00:00Z'), (2, '2024-07-18 00:15:00Z'),
           (3, '2024-07-18 00:30:00Z'), (4, 'infinity')
), landed AS (
    SELECT cycle, event_id FROM cycles JOIN checked_events ON received_at <= cutoff
), versions AS (
    SELECT cycle, store_id, source_order_id, status, total, completed_at, arrival,
           if(feed = 'polling', event_id, NULL) AS poll
    FROM order_versions JOIN landed USING (event_id) WHERE feed <> 'backfill'
    UNION ALL
    SELECT unnest(range(5)), store_id, source_order_id, status, total, completed_at, 0, NULL FROM food_orders
), orders AS (
    SELECT cycle, store_id, source_order_id, last(status ORDER BY arrival) AS status, last(total ORDER BY arrival) AS total,
           last(completed_at ORDER BY arrival) AS completed_at, arg_max(poll, arrival) AS last_poll
    FROM versions GROUP BY ALL
), polled AS (
    SELECT event_id AS last_poll, count(*) AS n FROM tree_items GROUP BY ALL
), kept AS (
    SELECT store_id, source_order_id, count(*) AS n FROM stored_items GROUP BY ALL
), listed AS (
    SELECT cycle, store_id, source_order_id, count(*) AS n
    FROM listed_items JOIN landed USING (event_id) WHERE is_first_list GROUP BY ALL
), states AS (
    SELECT cycle, store_id, source_order_id,
           {status: status, total: total, completed_at: completed_at,
            item_rows: if(last_poll IS NULL, coalesce(kept.n, listed.n, 0), coalesce(polled.n, 0))} AS state
    FROM orders LEFT JOIN polled USING (last_poll) LEFT JOIN kept USING (store_id, source_order_id)
    LEFT JOIN listed USING (cycle, store_id, source_order_id)
)
SELECT cycle::INTEGER AS cycle, store_id, source_order_id, if(old IS NULL, 'inserted', 'updated') AS change_kind,
       unnest(state), old.status AS old_status, old.total AS old_total
FROM (SELECT *, lag(state) OVER (PARTITION BY store_id, source_order_id ORDER BY cycle) AS old FROM states)
WHERE cycle > 0 AND state IS DISTINCT FROM old
