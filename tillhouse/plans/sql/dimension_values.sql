SELECT * FROM (
    SELECT 'brand' AS dimension, brand AS label FROM food_orders
    UNION SELECT 'channel', channel FROM food_orders
    UNION SELECT 'site', site FROM food_orders WHERE site <> 'Zunga'
    UNION SELECT 'excluded_product', subject FROM shop_settings WHERE kind = 'exclusion'
    UNION SELECT 'supplier', supplier_name FROM food_suppliers
)
WHERE label IS NOT NULL
