SELECT invoice_id, row_number() OVER (ORDER BY issued_on DESC, invoice_id DESC) AS list_position,
       supplier_name, invoice_no, issued_on, amount, due_on, (sum(amount) OVER ())::DECIMAL(22, 2) AS month_total
FROM invoices WHERE issued_on BETWEEN DATE '2024-07-01' AND DATE '2024-07-31'
