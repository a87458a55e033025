-- Transfer lines with the seats that they hold.
WITH tickets AS (
    SELECT order_item_key, order_key, event_key, coalesce(quantity, 1) AS seats
    FROM unified_order_items
    WHERE item_type = 'ticket'
), moved AS (
    SELECT tickets.*, r.root_order_key, o.order_id, coalesce(date_paid_gmt, date_created_gmt) AS transferred_at,
           r.root_order_key IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM transfer_roots c
               WHERE c.parent_order_key = r.order_key AND c.root_order_key = r.root_order_key
           ) AS last_in_chain,
           (SELECT sum(seats) FROM tickets b WHERE b.order_key = r.root_order_key) AS bought
    FROM tickets
    JOIN transfer_roots r USING (order_key)
    JOIN current_legacy_orders o USING (order_key)
)
SELECT order_item_key, order_key, event_key, root_order_key, transferred_at, seats,
       if(last_in_chain, row_number() OVER queue, NULL) AS hold_rank,
       CASE WHEN NOT last_in_chain THEN 0 WHEN bought IS NULL THEN seats
            ELSE greatest(0, least(seats, bought + seats - sum(seats) OVER queue)) END::BIGINT AS seats_held,
       root_order_key IS NOT NULL AND seats_held = 0 AS is_superseded
FROM moved
WINDOW queue AS (PARTITION BY root_order_key, last_in_chain ORDER BY transferred_at DESC, order_id DESC, order_item_key)
