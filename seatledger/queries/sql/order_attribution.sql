-- Paid orders with channel, metro and credit.
WITH booked AS (
    SELECT order_key, min(event_key) AS event_key FROM unified_order_items WHERE item_type = 'ticket' GROUP BY ALL
), credited AS (
    SELECT coalesce(transfer_root_order_key, order_key) AS order_key, sum(net_distributable) AS net,
           sum(platform_share) AS share
    FROM ticket_bookings
    GROUP BY 1
)
SELECT order_key, business_date, o.era, order_type, is_transfer, is_first_order, session_key,
       coalesce(channel_group, 'Unattributed') AS channel_group, coalesce(e.metro_key, billing_metro_key) AS metro_key,
       seats, gross_revenue, net_revenue, round(coalesce(net, 0), 6) AS net_distributable,
       round(coalesce(share, 0), 6) AS platform_share
FROM unified_orders o
JOIN first_orders USING (order_key)
LEFT JOIN purchase_bridge USING (order_key)
LEFT JOIN web_sessions USING (session_key)
LEFT JOIN booked USING (order_key)
LEFT JOIN unified_events e USING (event_key)
LEFT JOIN credited USING (order_key)
