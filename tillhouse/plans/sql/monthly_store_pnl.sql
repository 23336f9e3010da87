-- uses: order_costs
WITH sums AS (
    SELECT store_id, date_trunc('month', local_date)::DATE AS month_start, count(*) AS orders, sum(total) AS taken,
           sum(commission) AS fees, sum(tax) AS taxes, sum(delivery) AS couriers,
           sum(mapped_cogs) * if(sum(mapped_revenue) > 0, sum(item_revenue) / sum(mapped_revenue), 1) AS goods
    FROM order_costs GROUP BY ALL
)
SELECT store_id, month_start, orders, taken::DECIMAL(22, 2) AS revenue, fees::DECIMAL(22, 2) AS commission,
       taxes::DECIMAL(22, 2) AS tax, goods::DECIMAL(30, 8)::DECIMAL(22, 2) AS cogs, couriers::DECIMAL(22, 2) AS delivery,
       (taken - fees - taxes - couriers - goods)::DECIMAL(30, 8)::DECIMAL(22, 2) AS profit
FROM sums
