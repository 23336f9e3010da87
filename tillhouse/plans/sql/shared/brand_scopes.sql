-- Every brand, and null for the whole group.
SELECT brand AS scope FROM food_orders UNION SELECT NULL
