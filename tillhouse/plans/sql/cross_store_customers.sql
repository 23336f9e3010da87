-- uses: past_orders
WITH numbered AS (
    SELECT customer_id, store_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM diners
), linked AS (
    SELECT customer_id, store_id,
           if(length(digits) >= 8 AND digits <> repeat(digits[1], length(digits)),
              min(customer_id) OVER (PARTITION BY digits), customer_id) AS person_id
    FROM numbered
), own AS (
    SELECT customer_id, count(*) AS orders, sum(total) AS spend, max(created_at) AS last_at
    FROM past_orders WHERE is_valid GROUP BY ALL
)
SELECT customer_id, person_id, count(DISTINCT store_id) OVER person AS person_stores,
       coalesce(sum(orders) OVER person, 0)::BIGINT AS person_orders,
       coalesce(sum(spend) OVER person, 0)::DECIMAL(22, 2) AS person_spend, max(last_at) OVER person AS person_last_at,
       coalesce(orders >= 2 AND last_at < TIMESTAMPTZ '2024-06-18 00:30:00Z'
                AND person_last_at >= TIMESTAMPTZ '2024-06-18 00:30:00Z', false) AS active_elsewhere
FROM linked LEFT JOIN own USING (customer_id)
WINDOW person AS (PARTITION BY person_id)
