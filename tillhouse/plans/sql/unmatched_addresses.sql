-- uses: address_regions
SELECT row_number() OVER (ORDER BY orders DESC, address_prefix)::INTEGER AS rank, *
FROM (
    SELECT left(address_text, 70) AS address_prefix, count(*) AS orders
    FROM food_orders ANTI JOIN address_regions USING (address_text)
    WHERE order_type = 'delivery' AND address_text IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 25
