-- uses: past_orders
WITH days AS (
    SELECT store_id, local_date, count(*) AS n FROM past_orders WHERE is_valid GROUP BY ALL
), history AS (
    SELECT *, origin - local_date AS back
    FROM (SELECT DATE '2023-07-30' + 7 * w::INTEGER AS origin FROM range(50) AS r(w))
    JOIN days ON origin - local_date BETWEEN 1 AND 56
), runs AS (
    SELECT store_id, origin, coalesce(sum(n) FILTER (back > 28), 0) AS prior,
           CASE WHEN prior < 20 THEN 1 ELSE least(greatest((sum(n) - prior) / prior, 0.6), 1.5) END AS factor
    FROM history GROUP BY store_id, origin
), medians AS (
    SELECT store_id, origin, dayofweek(local_date) AS dow, median(n) AS typical FROM history GROUP BY ALL
), dates AS (
    SELECT store_id, origin, factor, coalesce(n, 0) AS actual,
           coalesce(round_even(round(factor * typical, 8), 0), 0) AS forecast
    FROM (SELECT *, origin + ahead::INTEGER AS local_date, ahead % 7 AS dow FROM runs, range(1, 8) AS r(ahead))
    LEFT JOIN medians USING (store_id, origin, dow) LEFT JOIN days USING (store_id, local_date)
)
SELECT store_id, origin, factor, sum(forecast)::BIGINT AS forecast_orders, sum(actual)::BIGINT AS actual_orders,
       sum(abs(forecast - actual))::BIGINT AS abs_error
FROM dates GROUP BY ALL
