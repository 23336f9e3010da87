-- uses: past_orders, site_scopes
WITH hours AS (
    SELECT scope, count(*) AS n, median(minutes)::DECIMAL(30, 10)::INTEGER AS typical,
           n >= 0.6 * max(n) OVER (PARTITION BY scope) AS is_peak
    FROM site_scopes JOIN past_orders ON scope IS NULL OR scope = site
    WHERE is_measurable AND age <= 60 GROUP BY scope, hour(local_at) HAVING n >= 5
)
SELECT scope AS site,
       sum(n * typical) FILTER (is_peak) / sum(n) FILTER (is_peak) AS peak_minutes,
       sum(n * typical) FILTER (NOT is_peak) / sum(n) FILTER (NOT is_peak) AS offpeak_minutes,
       100 * (peak_minutes - offpeak_minutes) / offpeak_minutes AS delta_pct,
       delta_pct::DECIMAL(30, 8) >= 15 AS bottleneck
FROM hours GROUP BY scope HAVING count(*) >= 3 AND count(DISTINCT is_peak) = 2
