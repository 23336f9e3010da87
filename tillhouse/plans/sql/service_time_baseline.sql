-- uses: past_orders, store_scopes
WITH served AS (
    SELECT store_id, minutes, completed_at AT TIME ZONE 'America/Sao_Paulo' AS done,
           completed_at BETWEEN TIMESTAMPTZ '2024-07-17 23:30:00Z' AND TIMESTAMPTZ '2024-07-18 00:30:00Z' AS is_recent,
           DATE '2024-07-17' - done::DATE IN (7, 14, 21, 28, 35, 42, 49, 56)
               AND strftime(done, '%H:%M') BETWEEN '20:31' AND '21:30' AS is_history
    FROM past_orders WHERE is_measurable AND (is_recent OR is_history)
)
SELECT scope AS store_id, count(*) FILTER (is_recent) AS samples, median(minutes) FILTER (is_recent) AS median_minutes,
       count(*) FILTER (is_history) AS history_samples, median(minutes) FILTER (is_history) AS typical_minutes
FROM store_scopes LEFT JOIN served ON scope IS NULL OR scope = store_id GROUP BY scope
