SELECT supplier_name, category, DATE '2024-07-22' AS order_date,
       coalesce(list_min(list_filter(
           list_transform(range(7), lambda n: DATE '2024-07-22' + n::INTEGER),
           lambda d: list_contains(string_split(delivery_days, ','), lower(strftime(d, '%a')))
       )), DATE '2024-07-22') AS delivery_date,
       delivery_date + term_days AS due_date, monthly_budget AS amount
FROM food_suppliers
