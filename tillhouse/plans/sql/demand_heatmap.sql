-- uses: past_orders
WITH taken AS (FROM past_orders WHERE is_valid AND age <= 60)
SELECT d::INTEGER AS dow, h::INTEGER AS local_hour, count(order_id) AS orders
FROM range(7) AS weekdays(d) CROSS JOIN range(24) AS hours(h)
LEFT JOIN taken ON dayofweek(local_at) = d AND hour(local_at) = h
WHERE h BETWEEN (SELECT min(hour(local_at)) - 1 FROM taken) AND (SELECT max(hour(local_at)) + 1 FROM taken)
GROUP BY d, h
