-- uses: checked_events
-- Each order's newest address.
SELECT store_id, source_order_id,
       nullif(trim(address ->> '$.neighborhood', ' '), '') AS neighborhood,
       TRY_CAST(address ->> '$.latitude' AS DECIMAL(10, 7)) AS lat,
       TRY_CAST(address ->> '$.longitude' AS DECIMAL(10, 7)) AS lng,
       trim(concat_ws(' ', address ->> '$.street', address ->> '$.complement', address ->> '$.reference',
                      address ->> '$.neighborhood'), ' ') AS address_text
FROM (SELECT *, doc -> '$.delivery_address' AS address FROM checked_events WHERE reason IS NULL AND is_feed_a)
WHERE json_type(address) = 'OBJECT'
QUALIFY arrival = max(arrival) OVER (PARTITION BY store_id, source_order_id)
