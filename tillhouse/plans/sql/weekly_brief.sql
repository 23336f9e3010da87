-- uses: past_orders
WITH last_week AS (
    FROM past_orders WHERE is_valid AND local_date BETWEEN DATE '2024-07-08' AND DATE '2024-07-14'
), week_before AS (
    SELECT count(*) AS n, coalesce(sum(total), 0) AS taken
    FROM past_orders WHERE is_valid AND local_date BETWEEN DATE '2024-07-01' AND DATE '2024-07-07'
), days AS (
    SELECT local_date::VARCHAR AS label, count(*) AS n, sum(total) AS taken FROM last_week GROUP BY local_date
), sections(section, label, orders, revenue) AS (
    SELECT 'week', 'last', count(*), coalesce(sum(total), 0) FROM last_week
    UNION ALL SELECT 'week', 'before', n, taken FROM week_before
    UNION ALL SELECT 'brand', brand, count(*), sum(total) FROM last_week WHERE brand IS NOT NULL GROUP BY brand
    UNION ALL (SELECT 'best_day', * FROM days ORDER BY taken DESC, label LIMIT 1)
    UNION ALL (SELECT 'worst_day', * FROM days WHERE (SELECT count(*) FROM days) >= 2 ORDER BY taken, label LIMIT 1)
)
SELECT section, label, orders, revenue::DECIMAL(22, 2) AS revenue,
       if(section = 'week' AND label = 'last' AND taken > 0, 100 * (revenue - taken) / taken, NULL) AS delta_pct
FROM sections, week_before
