-- Supplier, stock and unit cost of every ingredient that has any of them.
SELECT * FROM (SELECT match_text AS ingredient, maps_to AS supplier_name FROM lookup_rules WHERE kind = 'ingredient_supplier')
FULL JOIN (SELECT subject AS ingredient, amount AS on_hand FROM shop_settings WHERE kind = 'stock') USING (ingredient)
FULL JOIN (SELECT subject AS ingredient, amount AS unit_cost FROM shop_settings WHERE kind = 'ingredient_cost')
    USING (ingredient)
