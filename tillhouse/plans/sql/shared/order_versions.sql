-- uses: checked_events
-- Every sound order event of both feeds, in the stored orders' columns.
SELECT store_id, source_order_id, event_id, arrival, feed, store_site, created_at, completed_at,
       nullif(nullif(doc ->> '$.customer.id', ''), '0') AS source_customer_id,
       doc ->> '$.customer.name' AS customer_name,
       doc ->> '$.customer.phone' AS phone,
       doc ->> '$.status' AS status,
       doc ->> '$.order_type' AS order_type,
       doc ->> '$.sales_channel' AS channel,
       coalesce(list_sum((doc ->> '$.items[*].total_price')::DECIMAL(30, 8)[]), 0)::DECIMAL(12, 2) AS subtotal,
       coalesce(doc ->> '$.delivery_fee', '0')::DECIMAL(12, 2) AS delivery_fee,
       coalesce(list_sum((doc ->> '$.discounts[*].total')::DECIMAL(30, 8)[]), 0)::DECIMAL(12, 2) AS discount,
       coalesce(doc ->> '$.total', '0')::DECIMAL(12, 2) AS total,
       doc ->> '$.payments[0].payment_method' AS payment_method,
       list_filter(doc ->> '$.discounts[*].coupon_name', lambda name: name <> '')[1] AS coupon,
       doc ->> '$.cancellation_reason' AS cancel_reason,
       NULL::VARCHAR AS neighborhood
FROM checked_events WHERE reason IS NULL AND is_feed_a
UNION ALL
SELECT store_id, source_order_id, event_id, arrival, feed, store_site, created_at, completed_at,
       nullif(nullif(left(doc ->> '$.customer.id_customer', 50), ''), '0'),
       left(doc ->> '$.customer.name', 150),
       left(doc ->> '$.customer.phone[0]', 50),
       left(coalesce(s.maps_to, 'closed'), 30),
       left(coalesce(t.maps_to, 'delivery'), 30),
       left(coalesce(c.maps_to, lower(partner)), 30),
       coalesce(doc ->> '$.total_amount_items', '0')::DECIMAL(12, 2),
       coalesce(doc ->> '$.delivery.delivery_fee', '0')::DECIMAL(12, 2),
       coalesce(doc ->> '$.total_discount', '0')::DECIMAL(12, 2),
       coalesce(doc ->> '$.total_amount', '0')::DECIMAL(12, 2),
       left(doc ->> '$.payments[0].desc_store_payment_type', 50),
       left(doc ->> '$.discount_coupon', 50),
       CASE WHEN s.maps_to = 'canceled' THEN left(doc ->> '$.discount_reason', 500) END,
       left(doc ->> '$.delivery.district', 200)
FROM (
    SELECT *, coalesce(nullif(doc ->> '$.partner_sale.desc_partner_sale', ''), 'POS') AS partner
    FROM checked_events WHERE reason IS NULL AND feed = 'pos_sale'
)
LEFT JOIN lookup_rules s ON s.kind = 'status' AND s.match_text = (doc ->> '$.canceled')
LEFT JOIN lookup_rules t ON t.kind = 'order_type' AND t.match_text = (doc ->> '$.id_sale_type')
LEFT JOIN lookup_rules c ON c.kind = 'channel' AND c.match_text = partner
