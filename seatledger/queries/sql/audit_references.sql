-- Links that lead nowhere, and orders counted twice.
SELECT 'ticket_event' AS check_name, ticket_key AS row_key, event_key AS other_key
FROM ticket_facts ANTI JOIN unified_events USING (event_key)
WHERE event_key IS NOT NULL
UNION ALL
SELECT 'booking_event', order_item_key, event_key
FROM ticket_bookings ANTI JOIN unified_events USING (event_key)
WHERE event_key IS NOT NULL
UNION ALL
SELECT 'booking_without_event', order_item_key, NULL FROM ticket_bookings WHERE era = 'current' AND event_key IS NULL
UNION ALL
SELECT 'booking_order', order_item_key, coalesce(transfer_root_order_key, order_key) AS purchase
FROM ticket_bookings
WHERE purchase NOT IN (SELECT order_key FROM unified_orders)
UNION ALL
SELECT 'order_in_both_shops', s.order_key, o.order_key
FROM stage_shop_orders s
JOIN unified_orders o ON o.era = 'legacy' AND o.order_key = 'woo-' || trim(legacy_order_id, ' ')
WHERE source = 'webapp'
