-- uses: named_items
SELECT item_id, order_id, product, aliased FROM named_items WHERE NOT is_hidden
