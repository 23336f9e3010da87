-- uses: payables_schedule
WITH dates AS (
    SELECT due_date, sum(amount)::DECIMAL(22, 2) AS amount, count(*) AS bills,
           string_agg(supplier_name, ', ' ORDER BY amount DESC, supplier_name) AS supplier_names
    FROM payables_schedule GROUP BY due_date
)
SELECT *, row_number() OVER (ORDER BY amount DESC, due_date) = 1 AS is_peak, is_peak AND bills >= 2 AS clash,
       (sum(amount) OVER ())::DECIMAL(22, 2) AS month_total
FROM dates
