-- uses: tree_items
SELECT * EXCLUDE (options) FROM tree_items
