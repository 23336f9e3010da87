"""DataFrame-to-DataFrame transforms. They are independent of storage paths and do not publish tables.

Building blocks:   filters, grouping, joins, lookups, numbering, patterns, percentiles, documents
Feed ingestion:    events, feed_a, feed_b, order_merge, customer_merge, redelivery, order_stream
Enrichment:        enrichment, region_mining, region_model, integrity
Manual tables:     posts, settings, invoices, recipes
Reports:           sales, customers, operations, menu, delivery, finance, payables
Planning:          forecast, demand_model, stock
Monitoring:        alerts, alert_ticks, digests, chat
"""
