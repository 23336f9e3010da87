-- uses: route_questions, sales_by_period, winback_digest, goal_pacing, critical_stock
WITH figures AS (
    SELECT post_id, intent, period,
           CASE intent
               WHEN 'revenue' THEN MAP {'revenue': revenue, 'orders': orders, 'ticket': ticket}
               WHEN 'orders' THEN MAP {'orders': orders, 'revenue': revenue}
               WHEN 'ticket' THEN MAP {'ticket': ticket, 'orders': orders}
               WHEN 'cancellations' THEN MAP {'canceled': canceled}
               WHEN 'winback' THEN (
                   SELECT MAP {'lapsed': coalesce(max(lapsed), 0), 'lapsed_spend': coalesce(max(lapsed_spend), 0)}
                   FROM winback_digest)
               WHEN 'goal' THEN (
                   SELECT MAP {'goal': goal, 'actual': actual, 'pct': pct, 'gap': gap,
                               'needed_per_day': needed_per_day, 'pace': pace}
                   FROM goal_pacing WHERE brand = 'all')
               WHEN 'stock' THEN (
                   SELECT MAP {'critical': count(*) FILTER (state = 'critical'),
                               'unknown': count(*) FILTER (state = 'unknown')}
                   FROM critical_stock)
               ELSE MAP {'help': NULL}
           END AS metrics
    FROM route_questions JOIN sales_by_period USING (period)
)
SELECT post_id, unnest(map_keys(metrics)) AS metric, intent, period,
       unnest(map_values(metrics))::DECIMAL(22, 2) AS figure
FROM figures
