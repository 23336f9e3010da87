-- uses: past_orders
WITH ticks AS (
    SELECT TIMESTAMPTZ '2024-07-17 03:00:00Z' + to_minutes(m) AS tick, m FROM range(0, 21 * 60 + 31, 5) AS r(m)
), placed AS (
    SELECT *, DATE '2024-07-17' - local_date AS back, 60 * hour(local_at) + minute(local_at) AS minute_of_day
    FROM past_orders WHERE back IN (0, 1, 7, 14, 21, 28, 35, 42, 49, 56)
), served AS (
    SELECT minutes, completed_at, completed_at AT TIME ZONE 'America/Sao_Paulo' AS done,
           DATE '2024-07-17' - done::DATE AS back, 60 * hour(done) + minute(done) AS minute_of_day
    FROM past_orders WHERE is_measurable AND back IN (0, 1, 7, 14, 21, 28, 35, 42, 49, 56)
), so_far AS (
    SELECT tick, count(*) FILTER (back = 0 AND is_valid) AS today_orders,
           count(*) FILTER (back = 0 AND is_canceled) AS today_canceled,
           count(*) FILTER (is_valid AND created_at >= tick - INTERVAL 1 HOUR) AS last_hour
    FROM ticks LEFT JOIN placed ON back <= 1 AND created_at <= tick GROUP BY tick
), history AS (
    SELECT tick, count(*) AS samples, median(valid) AS typical, median(canceled) AS typical_canceled,
           median(nullif(in_hour, 0)) AS typical_hour
    FROM (
        SELECT tick, count(*) FILTER (is_valid) AS valid, count(*) FILTER (is_canceled) AS canceled,
               count(*) FILTER (is_valid AND minute_of_day > m - 60) AS in_hour
        FROM ticks JOIN placed ON back >= 7 AND minute_of_day <= m GROUP BY tick, back
    )
    GROUP BY tick
), service AS (
    SELECT tick, count(*) AS service_samples, median(minutes) AS median_minutes
    FROM ticks JOIN served ON completed_at BETWEEN tick - INTERVAL 1 HOUR AND tick GROUP BY tick
), past_service AS (
    SELECT tick, count(*) AS history_samples, median(minutes) AS typical_minutes
    FROM ticks JOIN served ON back >= 7 AND minute_of_day BETWEEN m - 59 AND m GROUP BY tick
), heard AS (
    SELECT tick, round((epoch_us(tick) - epoch_us(received_at)) / 60e6)::BIGINT AS silent_minutes
    FROM ticks ASOF LEFT JOIN feed_events ON tick >= received_at
), judged AS (
    SELECT tick, today_orders, last_hour, silent_minutes,
           coalesce(silent_minutes > 45 AND typical_hour >= 2, false) AS feed_down,
           NOT feed_down AND last_hour = 0 AND typical_hour >= 3 AS silence,
           today_orders < 0.6 * typical::DECIMAL(18, 1) AND typical >= 8 AND samples >= 4 AS slow_day,
           today_canceled >= 3 * greatest(coalesce(typical_canceled, 0), 1) AS cancellations,
           median_minutes >= 1.4 * typical_minutes - 1e-9 AND typical_minutes >= 15
               AND service_samples >= 3 AND history_samples >= 4 AS slow_service,
           today_orders >= 1.5 * typical AND typical >= 5 AND samples >= 4 AS strong_day
    FROM so_far JOIN heard USING (tick)
    LEFT JOIN history USING (tick) LEFT JOIN service USING (tick) LEFT JOIN past_service USING (tick)
)
SELECT tick, today_orders, last_hour, silent_minutes,
       concat_ws(',', if(cancellations, 'cancellations', NULL), if(feed_down, 'feed_down', NULL),
                 if(silence, 'silence', NULL), if(slow_day, 'slow_day', NULL),
                 if(slow_service, 'slow_service', NULL), if(strong_day, 'strong_day', NULL)) AS fired_rules,
       CASE WHEN feed_down OR silence THEN 'critical' WHEN slow_day OR cancellations OR slow_service THEN 'warning'
            WHEN strong_day THEN 'good' ELSE 'ok' END AS overall
FROM judged
