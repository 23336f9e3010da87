-- Each post once. doc is null unless the payload is a JSON object.
WITH documents AS (
    SELECT *, row_number() OVER (ORDER BY received_at, post_id) AS arrival,
           CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS doc
    FROM (SELECT DISTINCT * FROM api_posts)
)
SELECT *, regexp_replace(coalesce(doc ->> '$.name', ''), '^\s+|\s+$', '', 'g') AS name,
       TRY_CAST(doc ->> '$.amount' AS DECIMAL(30, 10)) AS posted
FROM documents
