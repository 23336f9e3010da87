-- uses: past_orders, sold_items
-- Valid orders with their commission, tax and delivery cost, and their items costed by spelling.
SELECT o.*,
       o.total::DECIMAL(20, 2) * coalesce(f.amount, 0) * 0.01 AS commission,
       o.total::DECIMAL(20, 2) * coalesce(t.amount, 0) * 0.01 AS tax,
       CASE WHEN order_type = 'delivery' THEN coalesce(d.amount, 0) ELSE 0 END AS delivery,
       coalesce(i.item_revenue, 0) AS item_revenue,
       coalesce(i.mapped_revenue, 0) AS mapped_revenue,
       coalesce(i.mapped_cogs, 0) AS mapped_cogs
FROM past_orders o
LEFT JOIN shop_settings f ON f.kind = 'channel_fee' AND f.subject = o.channel
LEFT JOIN shop_settings t ON t.kind = 'pnl_config' AND t.subject = 'tax_pct'
LEFT JOIN shop_settings d ON d.kind = 'pnl_config' AND d.subject = 'delivery_cost'
LEFT JOIN (
    SELECT order_id, sum(total) AS item_revenue, sum(total) FILTER (spelling_cost IS NOT NULL) AS mapped_revenue,
           sum(quantity * spelling_cost) AS mapped_cogs
    FROM sold_items GROUP BY order_id
) i USING (order_id)
WHERE o.is_valid
