-- uses: order_versions
SELECT * EXCLUDE (arrival, store_site, customer_name, phone, neighborhood) FROM order_versions
