-- uses: parsed_posts
WITH versions AS (
    SELECT *, 0 AS arrival FROM food_suppliers
    UNION ALL
    SELECT name, doc ->> '$.delivery_days' AS days, TRY_CAST(doc ->> '$.term_days' AS INTEGER) AS term,
           TRY_CAST(doc ->> '$.monthly_budget' AS DECIMAL(12, 2)) AS budget, doc ->> '$.category' AS category,
           received_at, arrival
    FROM parsed_posts
    WHERE route = 'supplier' AND name IN (SELECT supplier_name FROM food_suppliers)
      AND coalesce(days, term::VARCHAR, budget::VARCHAR, category) IS NOT NULL
)
SELECT supplier_name, arg_max(delivery_days, arrival) AS delivery_days, arg_max(term_days, arrival) AS term_days,
       arg_max(monthly_budget, arrival) AS monthly_budget, arg_max(category, arrival) AS category,
       arg_max(updated_at, arrival) AS updated_at
FROM versions GROUP BY supplier_name
