-- Each event once, with the reason why it is unsound, if any.
WITH documents AS (
    SELECT e.*, s.store_id, s.site AS store_site, TRY_CAST(payload AS JSON) AS doc,
           feed IN ('polling', 'backfill') AS is_feed_a
    FROM (SELECT DISTINCT * FROM feed_events) e LEFT JOIN stores s ON s.store_code = e.store_code
), fields AS (
    SELECT *,
           CASE WHEN is_feed_a THEN doc ->> '$.id' ELSE left(doc ->> '$.id_sale', 50) END AS source_order_id,
           list_transform([doc ->> '$.created_at', doc ->> '$.updated_at'], lambda t: CASE
               WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT[\d:.]+') THEN TRY_CAST(t || 'Z' AS TIMESTAMPTZ)
               WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)') THEN TRY_CAST(t AS TIMESTAMPTZ)
           END) AS times
    FROM documents
)
SELECT * EXCLUDE (times), times[1] AS created_at, times[2] AS completed_at,
       row_number() OVER (ORDER BY received_at, event_id) AS arrival,
       CASE WHEN store_id IS NULL THEN 'unknown_store'
            WHEN coalesce(feed, '') NOT IN ('polling', 'backfill', 'pos_sale', 'pos_items') THEN 'unknown_feed'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN coalesce(source_order_id, '') = '' THEN 'missing_id'
            WHEN json_type(doc, '$.total') IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')
              OR json_type(doc, '$.total_amount') IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT')
              OR ((doc ->> '$.created_at') IS NOT NULL AND times[1] IS NULL)
              OR ((doc ->> '$.updated_at') IS NOT NULL AND times[2] IS NULL) THEN 'bad_value'
       END AS reason
FROM fields
