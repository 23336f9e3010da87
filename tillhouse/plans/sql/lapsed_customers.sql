-- uses: aged_customers
SELECT row_number() OVER (ORDER BY spend DESC, customer_id)::INTEGER AS rank, customer_id, customer_name, phone,
       orders, spend, floor(idle)::INTEGER AS idle_days
FROM aged_customers JOIN diners USING (customer_id)
WHERE orders >= 2 AND idle > 30 AND length(phone) > 4
QUALIFY rank <= 30
