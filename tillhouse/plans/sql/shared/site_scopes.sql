-- Every site, and null for the whole group.
SELECT site AS scope FROM food_orders UNION SELECT NULL
