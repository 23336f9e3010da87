-- uses: parsed_posts
WITH entries AS (
    SELECT *, 0 AS arrival, 0 AS place FROM lookup_rules
    UNION ALL
    SELECT entry ->> '$.kind', entry ->> '$.match_text', entry ->> '$.maps_to', arrival, place
    FROM (
        SELECT *, unnest(doc -> '$.rows[*]') AS entry, generate_subscripts(doc -> '$.rows[*]', 1) AS place
        FROM parsed_posts WHERE route = 'rule_import'
    )
    UNION ALL
    SELECT route, nullif(name, ''), nullif(regexp_replace(doc ->> '$.supplier_name', '^\s+|\s+$', '', 'g'), ''), arrival, 0
    FROM parsed_posts WHERE route = 'ingredient_supplier'
)
SELECT kind, match_text,
       if(kind = 'brand', first(maps_to ORDER BY arrival, place), last(maps_to ORDER BY arrival, place)) AS maps_to
FROM entries WHERE kind IS NOT NULL AND match_text IS NOT NULL AND entries.maps_to IS NOT NULL
GROUP BY kind, match_text
