-- Every store, and null for the whole group.
SELECT store_id AS scope, store_code AS scope_code FROM stores UNION ALL SELECT NULL, NULL
