-- Capacity, price and seats sold per event.
WITH products AS (
    SELECT event_id::VARCHAR AS legacy_id, nullif(sum(ticket_capacity), 0)::BIGINT AS archive_capacity,
           max(regular_price) AS top_price, event_id AS post_id
    FROM legacy_posts
    WHERE post_type = 'product'
    GROUP BY event_id
), sales AS (
    SELECT legacy_event_id AS legacy_id, sum(quantity)::BIGINT AS seats, sum(subtotal) AS listed
    FROM stage_legacy_lines
    JOIN current_legacy_orders USING (order_key)
    WHERE paid
    GROUP BY ALL
), held AS (
    SELECT event_key, count(*) AS tickets
    FROM ticket_facts t
    JOIN stage_shop_orders USING (order_key)
    WHERE t.status IN ('Active', 'Paid', 'Used') AND source = 'webapp'
    GROUP BY ALL
), sourced AS (
    SELECT *, nullif(try_cast(j->>'capacity' AS BIGINT), 0) AS own_capacity,
           try_cast(j->>'ticketPriceCents' AS BIGINT) / 100 AS own_price,
           CASE WHEN era = 'legacy' AND archive_capacity IS NOT NULL THEN 'woo_products'
                WHEN own_capacity IS NOT NULL THEN 'cms'
                WHEN archive_capacity IS NOT NULL THEN 'woo_products' ELSE 'none' END AS capacity_source
    FROM unified_events
    LEFT JOIN shop_objects ON entity = 'events' AND record_key = event_key
    LEFT JOIN products USING (legacy_id)
    LEFT JOIN (SELECT post_id, event_cost FROM legacy_posts WHERE post_type = 'event') USING (post_id)
    LEFT JOIN sales USING (legacy_id)
    LEFT JOIN held USING (event_key)
)
SELECT event_key, if(capacity_source = 'cms', own_capacity, archive_capacity) AS capacity, capacity_source,
       round(coalesce(nullif(own_price, 0), listed / nullif(seats, 0), top_price, event_cost, own_price), 6)
           AS ticket_price,
       coalesce(seats, 0) + coalesce(tickets, 0) AS seats_sold,
       CASE WHEN capacity IS NOT NULL THEN greatest(capacity - seats_sold, 0) END AS seats_available
FROM sourced
