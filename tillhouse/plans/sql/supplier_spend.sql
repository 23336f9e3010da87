-- uses: month_invoices
SELECT supplier_name, count(invoice_id) AS invoice_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS spend,
       monthly_budget AS budget, spend > monthly_budget AS over_budget
FROM food_suppliers FULL JOIN month_invoices USING (supplier_name)
GROUP BY 1, monthly_budget
