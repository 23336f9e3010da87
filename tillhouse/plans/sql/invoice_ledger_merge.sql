-- uses: parsed_posts
WITH entries AS (
    SELECT post_id, arrival, received_at,
           regexp_replace(doc ->> '$.supplier_name', '^\s+|\s+$', '', 'g') AS supplier_name,
           nullif(regexp_replace(doc ->> '$.invoice_no', '^\s+|\s+$', '', 'g'), '') AS invoice_no,
           TRY_CAST(doc ->> '$.issued_on' AS DATE) AS issued_on, TRY_CAST(posted AS DECIMAL(12, 2)) AS amount,
           TRY_CAST(doc ->> '$.due_on' AS DATE) AS due_on
    FROM parsed_posts
    WHERE route = 'invoice' AND supplier_name <> '' AND posted > 0 AND amount IS NOT NULL
      AND (issued_on IS NULL) = ((doc ->> '$.issued_on') IS NULL) AND (due_on IS NULL) = ((doc ->> '$.due_on') IS NULL)
), stored AS (
    SELECT *, (
        SELECT min(arrival) FROM parsed_posts
        WHERE route = 'invoice_delete' AND TRY_CAST(doc ->> '$.invoice_id' AS DECIMAL(30, 10)) = i.invoice_id
    ) AS deleted
    FROM invoices i
), ledger AS (
    SELECT 'stored' AS origin, invoice_id AS origin_id, supplier_name, invoice_no, issued_on, amount, due_on, recorded_at
    FROM stored WHERE deleted IS NULL
    UNION ALL
    SELECT 'posted', post_id, supplier_name, invoice_no, issued_on, amount, due_on, received_at
    FROM entries e
    WHERE NOT EXISTS (
        FROM stored s WHERE s.supplier_name = e.supplier_name AND s.invoice_no = e.invoice_no
                        AND (s.deleted IS NULL OR s.deleted > e.arrival)
    )
    QUALIFY invoice_no IS NULL OR arrival = min(arrival) OVER (PARTITION BY supplier_name, invoice_no)
), corrections AS (
    FROM entries QUALIFY arrival = max(arrival) OVER (PARTITION BY supplier_name, invoice_no)
)
SELECT origin, origin_id, supplier_name, invoice_no, if(c.post_id IS NULL, l.issued_on, c.issued_on) AS issued_on,
       coalesce(c.amount, l.amount) AS amount, if(c.post_id IS NULL, l.due_on, c.due_on) AS due_on, recorded_at
FROM ledger l LEFT JOIN corrections c USING (supplier_name, invoice_no)
