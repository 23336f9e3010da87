-- uses: order_volume_baselines, feed_heartbeat, service_time_baseline
WITH measures AS (
    SELECT v.*, silent_minutes, s.samples AS service_samples, median_minutes, history_samples, typical_minutes,
           coalesce(silent_minutes > 45 AND typical_hour >= 2, false) AS feed_down
    FROM order_volume_baselines v
    JOIN feed_heartbeat h ON h.store_id IS NOT DISTINCT FROM v.store_id
    JOIN service_time_baseline s ON s.store_id IS NOT DISTINCT FROM v.store_id
), verdicts(store_id, rule, level, observed, baseline, fires) AS (
    SELECT store_id, 'feed_down', 'critical', silent_minutes, typical_hour, feed_down FROM measures
    UNION ALL SELECT store_id, 'silence', 'critical', last_hour, typical_hour,
                     NOT feed_down AND last_hour = 0 AND typical_hour >= 3 FROM measures
    UNION ALL SELECT store_id, 'slow_day', 'warning', today_orders, typical,
                     today_orders < 0.6 * typical::DECIMAL(18, 1) AND typical >= 8 AND samples >= 4 FROM measures
    UNION ALL SELECT store_id, 'cancellations', 'warning', today_canceled, typical_canceled,
                     today_canceled >= 3 * greatest(typical_canceled, 1) FROM measures
    UNION ALL SELECT store_id, 'slow_service', 'warning', median_minutes, typical_minutes,
                     median_minutes >= 1.4 * typical_minutes - 1e-9 AND typical_minutes >= 15
                         AND service_samples >= 3 AND history_samples >= 4 FROM measures
    UNION ALL SELECT store_id, 'strong_day', 'good', today_orders, typical,
                     today_orders >= 1.5 * typical AND typical >= 5 AND samples >= 4 FROM measures
)
SELECT store_id, rule, level, coalesce(fires, false) AS fired, observed, baseline,
       CASE WHEN bool_or(fires AND level = 'critical') OVER scope THEN 'critical'
            WHEN bool_or(fires AND level = 'warning') OVER scope THEN 'warning'
            WHEN bool_or(fires) OVER scope THEN 'good' ELSE 'ok' END AS overall
FROM verdicts WINDOW scope AS (PARTITION BY store_id)
