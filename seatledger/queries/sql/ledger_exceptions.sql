-- What the event economics cannot explain.
SELECT 'unresolved_customer' AS finding, order_key AS record_key, business_date,
       CASE WHEN gross_revenue = 0 THEN 'free' WHEN has_charge THEN 'charged' ELSE 'no_charge' END AS detail,
       NULL::BIGINT AS seats, gross_revenue AS amount
FROM unified_orders o
JOIN customer_identity USING (order_key)
LEFT JOIN order_payment_totals USING (order_key)
WHERE o.era = 'legacy' AND customer_hash IS NULL
UNION ALL
SELECT 'unpaid_seats', order_key, business_date,
       if(order_key IN (SELECT r.order_key FROM transfer_roots r), 'rootless_transfer', 'no_parent'),
       sum(net_seats)::BIGINT, round(sum(realized_revenue), 6)
FROM ticket_bookings JOIN unified_orders USING (order_key)
WHERE booking_kind = 'unpaid_zero_total'
GROUP BY order_key, business_date
UNION ALL
SELECT 'gift_card_sale', order_key, business_date, NULL, NULL, round(sum(realized_revenue), 6)
FROM order_item_economics JOIN unified_orders o USING (order_key)
WHERE o.era = 'legacy' AND item_type = 'giftCard'
GROUP BY order_key, business_date
UNION ALL
SELECT 'charge_without_order', txn_id, business_date,
       if(customer_hash IN (SELECT f.customer_hash FROM first_orders f WHERE NOT is_transfer),
          'known_customer', 'unknown_customer'), NULL, amount
FROM payment_order_match
WHERE txn_type IN ('charge', 'payment') AND order_key IS NULL
UNION ALL
SELECT 'undated_event', event_key, min(purchase_date), NULL, sum(net_seats)::BIGINT, round(sum(platform_share), 6)
FROM unified_events e JOIN ticket_bookings USING (event_key)
WHERE e.era = 'legacy' AND event_date IS NULL
GROUP BY event_key
