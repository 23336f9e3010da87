-- uses: customer_profile
SELECT row_number() OVER (ORDER BY spend DESC, customer_id)::INTEGER AS rank, customer_id, customer_name, phone,
       orders, spend, (last_at AT TIME ZONE 'America/Sao_Paulo')::DATE AS last_date
FROM customer_profile JOIN diners USING (customer_id)
QUALIFY rank <= 15
