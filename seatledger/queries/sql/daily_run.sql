-- The number of rows of each published table.
SELECT 'unified_venues' AS table_name, count(*) AS row_count FROM unified_venues
UNION ALL SELECT 'unified_instructors', count(*) FROM unified_instructors
UNION ALL SELECT 'unified_events', count(*) FROM unified_events
UNION ALL SELECT 'unified_orders', count(*) FROM unified_orders
UNION ALL SELECT 'unified_order_items', count(*) FROM unified_order_items
UNION ALL SELECT 'ticket_facts', count(*) FROM ticket_facts
UNION ALL SELECT 'refund_facts', count(*) FROM refund_facts
UNION ALL SELECT 'payment_order_match', count(*) FROM payment_order_match
UNION ALL SELECT 'seat_transfers', count(*) FROM seat_transfers
UNION ALL SELECT 'customer_identity', count(*) FROM customer_identity
UNION ALL SELECT 'order_item_economics', count(*) FROM order_item_economics
UNION ALL SELECT 'ticket_bookings', count(*) FROM ticket_bookings
UNION ALL SELECT 'daily_kpis', count(*) FROM daily_kpis
UNION ALL SELECT 'orders_reconciliation', count(*) FROM orders_reconciliation
UNION ALL SELECT 'web_sessions', count(*) FROM web_sessions
UNION ALL SELECT 'purchase_bridge', count(*) FROM purchase_bridge
UNION ALL SELECT 'search_daily_facts', count(*) FROM search_daily_facts
UNION ALL SELECT 'unified_ad_spend', count(*) FROM unified_ad_spend
UNION ALL SELECT 'ad_spend_allocation', count(*) FROM ad_spend_allocation
UNION ALL SELECT 'paid_performance', count(*) FROM paid_performance
UNION ALL SELECT 'booking_curve', count(*) FROM booking_curve
UNION ALL SELECT 'event_economics', count(*) FROM event_economics
UNION ALL SELECT 'event_peer_benchmarks', count(*) FROM event_peer_benchmarks
UNION ALL SELECT 'customer_lifetime', count(*) FROM customer_lifetime
