-- uses: past_orders
-- The clamped ratio of the last 28 days' orders to those of the 28 before.
SELECT CASE WHEN prior < 20 THEN 1 ELSE least(greatest(recent / prior, 0.6), 1.5) END AS factor
FROM (
    SELECT count(*) FILTER (age <= 28) AS recent, count(*) FILTER (age > 28) AS prior
    FROM past_orders WHERE is_valid AND age <= 56
)
