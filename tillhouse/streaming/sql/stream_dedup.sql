SELECT * FROM (SELECT DISTINCT * FROM feed_events)
QUALIFY coalesce(
    epoch_us(received_at)
        - lag(epoch_us(received_at)) OVER (PARTITION BY store_code, feed, payload ORDER BY received_at, event_id)
        > if(feed IN ('pos_sale', 'pos_items'), 3 * 24 * 60, 25) * 60000000::BIGINT,
    true
)
