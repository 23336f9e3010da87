-- uses: checked_events, order_versions
WITH openers AS (
    SELECT arg_min(event_id, arrival) AS event_id
    FROM order_versions ANTI JOIN food_orders USING (store_id, source_order_id) GROUP BY store_id, source_order_id
), outcomes AS (
    SELECT store_code, feed,
           CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN event_id IN (FROM openers) THEN 'new' ELSE feed END AS outcome
    FROM checked_events
)
SELECT store_code, feed, count(*) AS seen,
       count(*) FILTER (outcome = 'new') AS new_orders,
       count(*) FILTER (outcome IN ('polling', 'pos_sale')) AS updated,
       count(*) FILTER (outcome = 'backfill') AS skipped,
       count(*) FILTER (outcome = 'pos_items') AS item_lists,
       count(*) FILTER (outcome = 'rejected') AS rejected
FROM outcomes GROUP BY store_code, feed
