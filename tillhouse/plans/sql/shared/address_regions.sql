-- The winning region rule of each stored address that has one.
SELECT address_text, maps_to AS region, match_text AS matched_pattern
FROM (SELECT DISTINCT address_text FROM food_orders)
JOIN lookup_rules ON kind = 'region' AND lower(address_text) LIKE lower(match_text) ESCAPE '\'
QUALIFY row_number() OVER (PARTITION BY address_text ORDER BY length(match_text) DESC, match_text) = 1
