-- uses: order_versions
WITH ticks AS (
    SELECT TIMESTAMPTZ '2024-07-17 03:00:00Z' + to_minutes(m) AS tick, m FROM range(0, 21 * 60 + 31, 5) AS r(m)
), versions AS (
    SELECT * REPLACE (first(created_at) OVER (PARTITION BY store_id, source_order_id ORDER BY arrival) AS created_at)
    FROM (
        SELECT store_id, source_order_id, created_at, status, completed_at, arrival, received_at
        FROM order_versions JOIN (SELECT event_id, received_at FROM checked_events) USING (event_id)
        WHERE feed <> 'backfill'
        UNION ALL
        SELECT store_id, source_order_id, created_at, status, completed_at, 0, TIMESTAMPTZ '-infinity' FROM food_orders
    )
), dated AS (
    SELECT *, created_at AT TIME ZONE 'America/Sao_Paulo' AS made, completed_at AT TIME ZONE 'America/Sao_Paulo' AS done,
           DATE '2024-07-17' - made::DATE AS back, 60 * hour(made) + minute(made) AS made_minute,
           DATE '2024-07-17' - done::DATE AS done_back, 60 * hour(done) + minute(done) AS done_minute,
           (epoch_us(completed_at) - epoch_us(created_at)) / 60e6 AS minutes, status <> 'canceled' AS is_valid
    FROM versions WHERE back BETWEEN 0 AND 57 AND back % 7 <= 1
), known AS (
    SELECT * FROM ticks JOIN dated ON received_at <= tick
    QUALIFY arrival = max(arrival) OVER (PARTITION BY tick, store_id, source_order_id)
), so_far AS (
    SELECT tick, count(*) FILTER (back = 0 AND is_valid AND created_at <= tick) AS today_orders,
           count(*) FILTER (back = 0 AND NOT is_valid AND created_at <= tick) AS today_canceled,
           count(*) FILTER (is_valid AND created_at BETWEEN tick - INTERVAL 1 HOUR AND tick) AS last_hour
    FROM ticks LEFT JOIN known USING (tick) GROUP BY tick
), history AS (
    SELECT tick, count(valid) AS samples, coalesce(median(valid), 0) AS typical,
           coalesce(median(canceled), 0) AS typical_canceled, coalesce(median(nullif(in_hour, 0)), 0) AS typical_hour
    FROM ticks LEFT JOIN (
        SELECT tick, count(*) FILTER (is_valid) AS valid, count(*) FILTER (NOT is_valid) AS canceled,
               count(*) FILTER (is_valid AND made_minute > m - 60) AS in_hour
        FROM known WHERE back > 0 AND back % 7 = 0 AND made_minute <= m GROUP BY tick, back
    ) USING (tick)
    GROUP BY tick
), service AS (
    SELECT tick, count(now) AS service_samples, median(now) AS median_minutes,
           count(past) AS history_samples, median(past) AS typical_minutes
    FROM (
        SELECT tick, if(completed_at BETWEEN tick - INTERVAL 1 HOUR AND tick, minutes, NULL) AS now,
               if(done_back > 0 AND done_back % 7 = 0 AND done_minute BETWEEN m - 59 AND m, minutes, NULL) AS past
        FROM known WHERE status IN ('closed', 'delivered') AND minutes BETWEEN 1 AND 180
    )
    GROUP BY tick
), heard AS (
    SELECT tick, round((epoch_us(tick) - epoch_us(received_at)) / 60e6) AS silent_minutes
    FROM ticks ASOF LEFT JOIN feed_events ON tick >= received_at
), rules AS (
    SELECT tick, rule, level, coalesce(fired, false) AS fired, observed::DOUBLE AS observed, baseline::DOUBLE AS baseline
    FROM so_far JOIN heard USING (tick) JOIN history USING (tick) LEFT JOIN service USING (tick), LATERAL (VALUES
        ('feed_down', 'critical', silent_minutes > 45 AND typical_hour >= 2, silent_minutes, typical_hour),
        ('silence', 'critical', coalesce(silent_minutes, 0) <= 45 AND last_hour = 0 AND typical_hour >= 3,
         last_hour, typical_hour),
        ('slow_day', 'warning', 10 * today_orders < 6 * typical AND typical >= 8 AND samples >= 4, today_orders, typical),
        ('cancellations', 'warning', today_canceled >= 3 * greatest(typical_canceled, 1), today_canceled, typical_canceled),
        ('slow_service', 'warning', median_minutes >= 1.4 * typical_minutes - 1e-9 AND typical_minutes >= 15
         AND service_samples >= 3 AND history_samples >= 4, median_minutes, typical_minutes),
        ('strong_day', 'good', today_orders >= 1.5 * typical AND typical >= 5 AND samples >= 4, today_orders, typical)
    ) AS verdicts(rule, level, fired, observed, baseline)
)
SELECT *, ['critical', 'warning', 'good', 'ok'][
    min(if(fired, list_position(['critical', 'warning', 'good'], level), 4)) OVER (PARTITION BY tick)
] AS overall
FROM rules
