-- Orders up to the report moment, with their local time and their age in fractional days.
SELECT *, status <> 'canceled' AS is_valid, status = 'canceled' AS is_canceled,
       created_at AT TIME ZONE 'America/Sao_Paulo' AS local_at, local_at::DATE AS local_date,
       (epoch_us(TIMESTAMPTZ '2024-07-18 00:30:00Z') - epoch_us(created_at)) / 86400e6 AS age,
       (epoch_us(completed_at) - epoch_us(created_at)) / 60e6 AS minutes,
       status IN ('closed', 'delivered') AND minutes BETWEEN 1 AND 180 AS is_measurable
FROM food_orders WHERE created_at <= TIMESTAMPTZ '2024-07-18 00:30:00Z'
