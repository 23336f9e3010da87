-- The stored orders with their customer's source id.
SELECT o.*, d.source_customer_id FROM food_orders o LEFT JOIN diners d USING (customer_id)
