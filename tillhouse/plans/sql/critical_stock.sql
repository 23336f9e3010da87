-- uses: stock_plan
WITH covered AS (
    SELECT ingredient, uom, daily_use, on_hand,
           CASE WHEN on_hand IS NULL THEN NULL WHEN daily_use > 0 THEN on_hand / daily_use ELSE 999 END AS cover_days
    FROM stock_plan
)
SELECT 'critical' AS state, row_number() OVER (ORDER BY round(cover_days, 10), ingredient, uom)::INTEGER AS rank, *
FROM covered WHERE round(cover_days, 10) < 3 QUALIFY rank <= 10
UNION ALL
SELECT 'unknown', row_number() OVER (ORDER BY uom = 'kg' DESC, daily_use DESC, ingredient, uom)::INTEGER AS rank, *
FROM covered WHERE on_hand IS NULL QUALIFY rank <= 10
