-- uses: past_orders, site_scopes
WITH day_groups AS (
    SELECT scope, dayofweek(local_at) IN (5, 6, 0) AS is_weekend,
           (count(*) / count(DISTINCT local_date))::DECIMAL(30, 8)::DECIMAL(18, 1) AS per_day,
           avg(total)::DECIMAL(30, 8)::DECIMAL(12, 2) AS ticket
    FROM site_scopes JOIN past_orders ON scope IS NULL OR scope = site
    WHERE is_valid AND age <= 60 GROUP BY ALL
)
SELECT s.scope AS site, e.per_day AS weekend_per_day, m.per_day AS midweek_per_day,
       e.ticket AS weekend_ticket, m.ticket AS midweek_ticket,
       100 * (e.ticket - m.ticket) / nullif(m.ticket, 0) AS ticket_gap_pct,
       coalesce(abs(ticket_gap_pct::DECIMAL(30, 8)) >= 3, false) AS notable
FROM site_scopes s
LEFT JOIN day_groups e ON e.scope IS NOT DISTINCT FROM s.scope AND e.is_weekend
LEFT JOIN day_groups m ON m.scope IS NOT DISTINCT FROM s.scope AND NOT m.is_weekend
