-- uses: order_costs
WITH sums AS (
    SELECT sum(total) AS revenue, sum(discount) AS discounts, sum(commission) AS commission, sum(tax) AS tax,
           sum(mapped_cogs) * if(sum(mapped_revenue) > 0, sum(item_revenue) / sum(mapped_revenue), 1) AS cogs,
           sum(delivery) AS delivery
    FROM order_costs WHERE local_date >= DATE '2024-07-01'
)
SELECT unnest(range(1, 9))::INTEGER AS line_no, unnest(['+', '-', '=', '-', '-', '-', '-', '=']) AS sign,
       unnest(['gross', 'discounts', 'revenue', 'commission', 'tax', 'cogs', 'delivery', 'profit']) AS label,
       unnest(list_transform(
           [revenue + discounts, discounts, revenue, commission, tax, cogs, delivery,
            revenue - commission - tax - cogs - delivery],
           lambda figure: coalesce(figure, 0)::DECIMAL(30, 7)::DECIMAL(22, 2)
       )) AS amount
FROM sums
