-- uses: past_orders
WITH periods(period, first_date, last_date, max_age) AS (VALUES
    ('today', '2024-07-17', '2024-07-17', 999), ('yesterday', '2024-07-16', '2024-07-16', 999),
    ('this_week', '2024-07-15', '2024-07-17', 999), ('last_week', '2024-07-08', '2024-07-14', 999),
    ('this_month', '2024-07-01', '2024-07-17', 999), ('last_month', '2024-06-01', '2024-06-30', 999),
    ('last_30_dates', '2024-06-18', '2024-07-17', 999), ('date_range', '2024-03-10', '2024-04-20', 999),
    ('rolling_60_days', '2024-01-01', '2024-07-17', 60)
)
SELECT period, count(*) FILTER (is_valid) AS orders,
       coalesce(sum(total) FILTER (is_valid), 0)::DECIMAL(22, 2) AS revenue,
       coalesce(avg(total) FILTER (is_valid), 0)::DECIMAL(30, 8)::DECIMAL(12, 2) AS ticket,
       count(*) FILTER (is_canceled) AS canceled
FROM periods LEFT JOIN past_orders ON local_date BETWEEN first_date::DATE AND last_date::DATE AND age <= max_age
GROUP BY period
