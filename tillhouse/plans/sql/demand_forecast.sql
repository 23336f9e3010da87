-- uses: past_orders, site_scopes
WITH days AS (
    SELECT scope, local_date, count(*) AS n, sum(total)::DOUBLE AS taken
    FROM site_scopes JOIN past_orders ON scope IS NULL OR scope = site
    WHERE is_valid AND DATE '2024-07-17' - local_date BETWEEN 1 AND 56 GROUP BY scope, local_date
), trends AS (
    SELECT scope, coalesce(sum(n) FILTER (local_date < DATE '2024-06-19'), 0) AS prior,
           CASE WHEN prior < 20 THEN 1 ELSE least(greatest((sum(n) - prior) / prior, 0.6), 1.5) END AS factor
    FROM days GROUP BY scope
), forecasts AS (
    SELECT d.scope AS site, DATE '2024-07-17' + ahead::INTEGER AS forecast_date, count(*)::INTEGER AS samples, factor,
           round_even(round(median(n) * factor, 8), 0)::BIGINT AS orders,
           round_even(round(list(n ORDER BY n)[1 + samples // 4] * factor, 8), 0)::BIGINT AS orders_low,
           round_even(round(list(n ORDER BY n)[1 + 3 * samples // 4] * factor, 8), 0)::BIGINT AS orders_high,
           (median(taken) * factor)::DECIMAL(30, 8)::DECIMAL(22, 2) AS revenue,
           (list(taken ORDER BY taken)[1 + samples // 4] * factor)::DECIMAL(30, 8)::DECIMAL(22, 2) AS revenue_low,
           (list(taken ORDER BY taken)[1 + 3 * samples // 4] * factor)::DECIMAL(30, 8)::DECIMAL(22, 2) AS revenue_high
    FROM days d JOIN trends t ON t.scope IS NOT DISTINCT FROM d.scope
    JOIN range(1, 8) AS r(ahead) ON dayofweek(DATE '2024-07-17' + ahead::INTEGER) = dayofweek(local_date)
    GROUP BY d.scope, ahead, factor
)
SELECT *, (sum(orders) OVER (PARTITION BY site))::BIGINT AS week_orders,
       (sum(revenue) OVER (PARTITION BY site))::DECIMAL(22, 2) AS week_revenue
FROM forecasts
