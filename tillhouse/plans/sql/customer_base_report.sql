-- uses: aged_customers
SELECT section, label, count(*) AS customers
FROM (
    SELECT 'frequency' AS section,
           CASE WHEN orders >= 7 THEN '7+' WHEN orders >= 4 THEN '4-6' WHEN orders >= 2 THEN '2-3' ELSE '1' END AS label
    FROM aged_customers
    UNION ALL
    SELECT 'recency',
           CASE WHEN idle > 90 THEN '90+' WHEN idle > 60 THEN '60-90' WHEN idle > 30 THEN '30-60' ELSE '0-30' END
    FROM aged_customers
    UNION ALL
    SELECT 'new_week', date_trunc('week', first_at AT TIME ZONE 'America/Sao_Paulo')::DATE::VARCHAR FROM aged_customers
)
GROUP BY ALL
