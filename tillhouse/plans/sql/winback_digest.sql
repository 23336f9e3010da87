-- uses: aged_customers
SELECT row_number() OVER (ORDER BY spend DESC, customer_id)::INTEGER AS rank, customer_id, customer_name,
       floor(idle)::INTEGER AS idle_days, spend, count(*) OVER () AS lapsed,
       (sum(spend) OVER ())::DECIMAL(22, 2) AS lapsed_spend
FROM aged_customers JOIN diners USING (customer_id)
WHERE orders >= 2 AND idle > 30
QUALIFY rank <= 5
