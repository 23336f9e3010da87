-- uses: customer_profile
-- Customers with the fractional days since their last valid order.
SELECT *, (epoch_us(TIMESTAMPTZ '2024-07-18 00:30:00Z') - epoch_us(last_at)) / 86400e6 AS idle FROM customer_profile
