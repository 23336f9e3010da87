-- uses: menu_engineering_report
SELECT product, display_name, qty, revenue FROM menu_engineering_report
WHERE contains(strip_accents(lower(display_name)), 'cao')
