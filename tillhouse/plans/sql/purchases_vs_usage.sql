-- uses: named_items, past_orders, recipe_book_build
WITH entries AS (
    SELECT date_trunc('month', local_date)::DATE AS month_start, s.maps_to AS supplier_name,
           coalesce(i.quantity, 0)::DECIMAL(38, 0) * b.quantity * c.amount AS cost,
           if(c.amount IS NULL, ingredient, NULL) AS without_cost
    FROM named_items i JOIN past_orders USING (order_id) JOIN recipe_book_build b USING (product)
    LEFT JOIN lookup_rules s ON s.kind = 'ingredient_supplier' AND s.match_text = ingredient
    LEFT JOIN shop_settings c ON c.kind = 'ingredient_cost' AND c.subject = ingredient
    WHERE is_valid AND category IS DISTINCT FROM 'combo'
    UNION ALL BY NAME
    SELECT date_trunc('month', issued_on)::DATE AS month_start, supplier_name, amount
    FROM invoices WHERE issued_on IS NOT NULL
)
SELECT month_start, supplier_name, coalesce(round(sum(cost), 2), 0) AS used_cost,
       count(DISTINCT without_cost) AS uncosted, count(amount) AS invoice_count, coalesce(sum(amount), 0) AS invoiced,
       invoiced - used_cost AS gap
FROM entries GROUP BY month_start, supplier_name
