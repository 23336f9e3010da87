-- uses: sold_items
SELECT row_number() OVER (ORDER BY qty DESC, product)::INTEGER AS rank, *
FROM (
    SELECT product, max(item_name) AS display_name, coalesce(sum(quantity), 0)::BIGINT AS qty,
           coalesce(sum(total), 0)::DECIMAL(22, 2) AS revenue
    FROM sold_items WHERE local_date >= DATE '2024-06-18' AND category IS DISTINCT FROM 'combo' GROUP BY product
)
QUALIFY rank <= 10
