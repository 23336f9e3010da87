-- uses: past_orders, store_scopes
WITH scoped AS (
    SELECT *, DATE '2024-07-17' - local_date AS back, strftime(local_at, '%H:%M') AS clock_time
    FROM store_scopes JOIN past_orders ON (scope IS NULL OR scope = store_id) AND age < 58
), so_far AS (
    SELECT scope, count(*) FILTER (back = 0 AND is_valid) AS today_orders,
           count(*) FILTER (back = 0 AND is_canceled) AS today_canceled,
           count(*) FILTER (is_valid AND created_at >= TIMESTAMPTZ '2024-07-17 23:30:00Z') AS last_hour
    FROM scoped GROUP BY scope
), history AS (
    SELECT scope, count(*) AS samples, median(valid) AS typical, median(canceled) AS typical_canceled,
           median(in_hour) FILTER (in_hour > 0) AS typical_hour
    FROM (
        SELECT scope, count(*) FILTER (is_valid) AS valid, count(*) FILTER (is_canceled) AS canceled,
               count(*) FILTER (is_valid AND clock_time >= '20:31') AS in_hour
        FROM scoped WHERE back IN (7, 14, 21, 28, 35, 42, 49, 56) AND clock_time <= '21:30' GROUP BY scope, back
    )
    GROUP BY scope
), reasons AS (
    SELECT scope, coalesce(nullif(trim(cancel_reason, ' '), ''), 'unknown') AS reason
    FROM scoped WHERE back = 0 AND is_canceled GROUP BY scope, reason
    QUALIFY row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, reason) = 1
)
SELECT s.scope AS store_id, coalesce(today_orders, 0) AS today_orders, coalesce(today_canceled, 0) AS today_canceled,
       coalesce(last_hour, 0) AS last_hour, coalesce(samples, 0) AS samples, coalesce(typical, 0) AS typical,
       coalesce(typical_canceled, 0) AS typical_canceled, coalesce(typical_hour, 0) AS typical_hour,
       reason AS top_cancel_reason
FROM store_scopes s
LEFT JOIN so_far t ON t.scope IS NOT DISTINCT FROM s.scope
LEFT JOIN history h ON h.scope IS NOT DISTINCT FROM s.scope
LEFT JOIN reasons r ON r.scope IS NOT DISTINCT FROM s.scope
