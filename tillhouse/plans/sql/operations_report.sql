-- uses: past_orders
WITH taken AS (
    SELECT *, dayofweek(local_at)::INTEGER AS dow, hour(local_at)::INTEGER AS h FROM past_orders WHERE is_valid AND age <= 60
), hours AS (
    SELECT dow, h, count(*) AS n, max(count(*)) OVER (PARTITION BY dow) AS most FROM taken GROUP BY dow, h
), weekdays AS (
    SELECT dow, (count(*) / count(DISTINCT local_date))::DECIMAL(30, 8)::DECIMAL(18, 1) AS orders_per_day,
           avg(total)::DECIMAL(30, 8)::DECIMAL(12, 2) AS ticket,
           (SELECT min(h) FROM hours WHERE hours.dow = taken.dow AND n >= 0.6 * most) AS peak_start,
           (SELECT min(h) FROM hours WHERE hours.dow = taken.dow AND n = most) AS peak_hour
    FROM taken GROUP BY dow
)
SELECT *, row_number() OVER (ORDER BY orders_per_day DESC, dow) = 1 AS is_strongest,
       row_number() OVER (ORDER BY orders_per_day, dow) = 1 AS is_weakest,
       (100 * orders_per_day / max(orders_per_day) OVER ())::DECIMAL(30, 8)::INTEGER AS pct_of_strongest,
       rank() OVER (ORDER BY peak_start) = 1 AS peaks_first
FROM weekdays
