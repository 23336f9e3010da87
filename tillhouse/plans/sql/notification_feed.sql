-- uses: anomaly_alerts, daily_close, weekly_brief, winback_digest, cost_review, stalled_and_declining_products
SELECT topic, rank::INTEGER AS rank, subject, figure::DOUBLE AS figure
FROM (
    SELECT 'alert' AS topic, row_number() OVER (ORDER BY
               list_position(['feed_down', 'silence', 'slow_day', 'cancellations', 'slow_service'], rule)) AS rank,
           rule AS subject, observed AS figure
    FROM anomaly_alerts WHERE store_id IS NULL AND fired AND level IN ('critical', 'warning')
    UNION ALL SELECT 'daily_close', 1, 'revenue', revenue FROM daily_close
    UNION ALL SELECT 'weekly_brief', 1, 'revenue', revenue FROM weekly_brief WHERE section = 'week' AND label = 'last'
    UNION ALL SELECT 'winback', rank, customer_name, spend FROM winback_digest
    UNION ALL SELECT 'uncosted', rank, display_name, qty FROM cost_review WHERE section = 'uncosted'
    UNION ALL SELECT 'stale_costs', 1, 'products', qty FROM cost_review WHERE section = 'stale' AND qty > 0
    UNION ALL SELECT flag, row_number() OVER (ORDER BY qty_56d DESC, product) AS rank, display_name, idle_days
              FROM stalled_and_declining_products WHERE flag = 'stalled' QUALIFY rank <= 6
    UNION ALL SELECT flag, row_number() OVER (ORDER BY drop_pct DESC, product) AS rank, display_name, drop_pct
              FROM stalled_and_declining_products WHERE flag = 'declining' QUALIFY rank <= 6
)
