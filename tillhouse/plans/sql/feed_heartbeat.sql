-- uses: store_scopes
SELECT scope AS store_id, max(received_at) AS last_received_at,
       round((epoch_us(TIMESTAMPTZ '2024-07-18 00:30:00Z') - epoch_us(last_received_at)) / 60e6)::BIGINT AS silent_minutes
FROM store_scopes
LEFT JOIN feed_events ON (scope IS NULL OR scope_code = store_code) AND received_at <= TIMESTAMPTZ '2024-07-18 00:30:00Z'
GROUP BY scope
