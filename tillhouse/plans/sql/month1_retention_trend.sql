-- uses: past_orders, brand_scopes
WITH visits AS (
    SELECT scope, customer_id, date_trunc('month', local_date)::DATE AS visited,
           min(visited) OVER (PARTITION BY scope, customer_id) AS cohort
    FROM brand_scopes JOIN past_orders ON scope IS NULL OR scope = brand
    WHERE is_valid AND customer_id IS NOT NULL
), cohorts AS (
    SELECT scope, cohort, count(DISTINCT customer_id) FILTER (date_diff('month', cohort, visited) = 1) AS returned,
           (100 * returned / count(DISTINCT customer_id))::DECIMAL(30, 8)::DECIMAL(18, 1) AS pct
    FROM visits GROUP BY scope, cohort HAVING returned > 0
)
SELECT scope AS brand, min(cohort) AS first_cohort, arg_min(pct, cohort) AS first_pct,
       max(cohort) AS last_cohort, arg_max(pct, cohort) AS last_pct, (last_pct - first_pct)::DECIMAL(18, 1) AS delta
FROM cohorts GROUP BY scope HAVING count(*) >= 2
