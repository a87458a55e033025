-- Ticket lines with customer, timing and cancellation.
SELECT order_item_key, order_key, event_key, i.era, booking_kind, transfer_root_order_key, customer_hash,
       business_date AS purchase_date, least(business_date, event_date) AS sale_date,
       event_date - business_date AS days_before_event, i.seats, if(cancelled, 0, i.seats) AS net_seats,
       cancelled AS is_cancelled, realized_revenue, i.refunded_amount, i.disputed_amount, i.processing_fee,
       i.fee_source, net_distributable, platform_share, instructor_share
FROM order_item_economics i
JOIN line_deductions d USING (order_item_key)
JOIN unified_orders USING (order_key)
LEFT JOIN customer_identity USING (order_key)
LEFT JOIN current_legacy_orders a USING (order_key)
LEFT JOIN unified_events USING (event_key),
LATERAL (
    SELECT if(transfer_root_order_key IS NULL,
              d.is_cancelled AND order_item_key NOT IN (SELECT f.order_item_key FROM fully_moved_lines f),
              i.seats = 0 OR a.status = 'refunded' OR realized_revenue > 0 AND (
                  realized_revenue <= i.refunded_amount + 0.005
                  OR order_item_key IN (SELECT transfer_item_key FROM unrounded_seat_moves m WHERE m.refund_by_status))
           ) AS cancelled
)
WHERE item_type = 'ticket'
