-- uses: past_orders
WITH channels AS (
    SELECT channel, count(*) AS orders, sum(total)::DECIMAL(22, 2) AS gross, amount AS fee_pct,
           (gross * coalesce(amount, 0) * 0.01)::DECIMAL(22, 2) AS commission,
           (gross * (1 - coalesce(amount, 0) * 0.01))::DECIMAL(22, 2) AS net
    FROM past_orders LEFT JOIN shop_settings ON kind = 'channel_fee' AND subject = channel
    WHERE is_valid AND local_date >= DATE '2024-06-18' GROUP BY channel, amount
), totals AS (
    SELECT sum(gross)::DECIMAL(22, 2) AS all_gross, sum(commission)::DECIMAL(22, 2) AS all_commission,
           sum(net)::DECIMAL(22, 2) AS all_net,
           (100 * all_commission / greatest(all_gross, 1))::DECIMAL(30, 8)::DECIMAL(18, 1) AS commission_share_pct,
           count(channel) FILTER (fee_pct IS NULL) AS unconfigured
    FROM channels
)
SELECT * FROM channels, totals
