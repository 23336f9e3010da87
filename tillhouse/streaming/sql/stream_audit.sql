-- uses: checked_events
SELECT count(*) AS seen, count(reason) AS rejected, count(DISTINCT event_id) FILTER (reason IS NOT NULL) AS quarantined
FROM (SELECT event_id FROM feed_events) JOIN checked_events USING (event_id)
