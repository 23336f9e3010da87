-- uses: back_office_cycles, rule_table_merge, goal_upsert, supplier_patch, invoice_ledger_merge
SELECT 'settings' AS section, * EXCLUDE (cycle, post_id) FROM back_office_cycles WHERE cycle = 3
UNION ALL BY NAME SELECT 'rules' AS section, * FROM rule_table_merge
UNION ALL BY NAME SELECT 'goals' AS section, * FROM goal_upsert
UNION ALL BY NAME SELECT 'suppliers' AS section, * FROM supplier_patch
UNION ALL BY NAME SELECT 'invoices' AS section, * FROM invoice_ledger_merge
