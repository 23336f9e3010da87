-- uses: parsed_posts
WITH hides AS (
    SELECT subject AS product, updated_at AS excluded_at, 0 AS arrival FROM shop_settings WHERE kind = 'exclusion'
    UNION ALL
    SELECT lower(name), received_at, arrival FROM parsed_posts WHERE route = 'exclude' AND name <> ''
)
SELECT product, first(excluded_at ORDER BY arrival) AS excluded_at
FROM hides h
WHERE NOT EXISTS (FROM parsed_posts r WHERE route = 'restore' AND lower(name) = h.product AND r.arrival > h.arrival)
GROUP BY product
