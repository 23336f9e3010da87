WITH combos AS (
    SELECT match_text AS combo, maps_to AS base FROM lookup_rules WHERE kind = 'combo_base'
), composed AS (
    SELECT product, ingredient, arg_max(quantity, turn) AS quantity, arg_min(uom, turn) AS uom
    FROM (
        SELECT *, 0 AS turn FROM recipes
        UNION ALL SELECT combo, ingredient, quantity, uom, 1 FROM combos JOIN recipes ON product = base
        UNION ALL SELECT combo, 'Mandioca', 0.1, 'kg', 2 FROM combos
        UNION ALL SELECT combo, 'Cartucho', 1.0, 'un', 3 FROM combos
        UNION ALL SELECT combo, maps_to, 1.0, 'un', 4
                  FROM combos JOIN lookup_rules ON kind = 'combo_drink' AND match_text = combo
    )
    GROUP BY ALL
)
SELECT product, ingredient, arg_max(quantity, turn)::DECIMAL(10, 3) AS quantity, arg_min(uom, turn) AS uom
FROM (
    SELECT *, 0 AS turn FROM composed
    UNION ALL
    SELECT match_text, ingredient, quantity, uom, 1 FROM composed JOIN lookup_rules ON kind = 'mirror' AND maps_to = product
)
GROUP BY ALL
