-- uses: checked_events
SELECT event_id, store_code, feed, reason, payload, received_at FROM checked_events WHERE reason IS NOT NULL
