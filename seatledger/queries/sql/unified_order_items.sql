-- The order lines of both shops.
SELECT record_key AS order_item_key, j->>'orderKey' AS order_key, 'current' AS era, j->>'itemType' AS item_type,
       j->>'eventKey' AS event_key, j->>'ticketKey' AS ticket_key, try_cast(j->>'quantity' AS BIGINT) AS quantity,
       try_cast(j->>'unitPriceCents' AS BIGINT) / 100 AS unit_price,
       try_cast(j->>'lineTotalCents' AS BIGINT) / 100 AS line_total, j->>'status' AS status
FROM shop_objects
WHERE entity = 'order_items'
UNION ALL
SELECT order_item_key, order_key, 'legacy',
       CASE product_kind WHEN 'ticket' THEN 'ticket' WHEN 'gift_card' THEN 'giftCard' ELSE 'other' END,
       (SELECT min(event_key) FROM unified_events WHERE legacy_id = legacy_event_id), NULL, quantity, unit_price,
       line_total, 'completed'
FROM stage_legacy_lines SEMI JOIN current_legacy_orders USING (order_key)
