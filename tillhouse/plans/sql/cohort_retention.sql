-- uses: past_orders
WITH visits AS (
    SELECT customer_id, date_trunc('month', local_date)::DATE AS visited, min(visited) OVER (PARTITION BY customer_id) AS cohort
    FROM past_orders WHERE is_valid AND customer_id IS NOT NULL
), cells AS (
    SELECT cohort, date_diff('month', cohort, visited) AS month_offset, count(DISTINCT customer_id) AS n
    FROM visits GROUP BY ALL
), grid AS (
    SELECT cohort, n AS cohort_size, unnest(range((SELECT max(month_offset) + 1 FROM cells))) AS month_offset,
           date_diff('month', cohort, DATE '2024-07-01') AS elapsed
    FROM cells WHERE cells.month_offset = 0
)
SELECT cohort, month_offset::INTEGER AS month_offset, cohort_size,
       CASE WHEN month_offset <= elapsed THEN coalesce(n, 0) END AS active,
       (100 * active / cohort_size)::DECIMAL(30, 8)::DECIMAL(18, 1) AS pct, month_offset = elapsed AS is_current
FROM grid LEFT JOIN cells USING (cohort, month_offset)
