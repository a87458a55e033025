-- Every pin beside the figure that it names.
WITH named AS (
    SELECT p.*, (SELECT min(event_key) FROM unified_events WHERE legacy_id::VARCHAR = subject) AS named_event
    FROM pinned_values p
), sums AS (
    SELECT pin_id, sum(CASE measure WHEN 'net_seats' THEN net_seats WHEN 'realized_revenue' THEN realized_revenue
        WHEN 'refunded_amount' THEN refunded_amount WHEN 'processing_fee' THEN processing_fee
        WHEN 'net_distributable' THEN net_distributable WHEN 'platform_share' THEN platform_share
        WHEN 'instructor_share' THEN instructor_share END) AS summed
    FROM named p
    JOIN ticket_bookings b ON CASE scope
        WHEN 'event' THEN b.event_key = named_event
        WHEN 'moved_in' THEN b.event_key = named_event AND b.booking_kind = 'transfer_in'
        ELSE subject = CASE scope WHEN 'order' THEN order_key WHEN 'root' THEN transfer_root_order_key END
            AND (p.event_key IS NULL OR p.event_key = b.event_key)
            AND (p.booking_kind IS NULL OR p.booking_kind = b.booking_kind) END
    GROUP BY pin_id
    UNION ALL
    SELECT pin_id, coalesce(sum(if(measure = 'orders', 1, if(order_type = 'ticket', gross_revenue, 0))), 0)
    FROM named JOIN unified_orders ON scope = 'period' AND era = subject AND business_date BETWEEN date_from AND date_to
    GROUP BY pin_id
), compared AS (
    SELECT p.* EXCLUDE (named_event),
           CASE WHEN scope = 'pace' THEN measure IN ('first_sale_days_before', 'days_before_at_sellout', 'sold_out')
                WHEN scope = 'period' THEN measure IN ('orders', 'ticket_revenue')
                ELSE scope IN ('order', 'root', 'event', 'moved_in') AND measure IN ('net_seats', 'realized_revenue',
                    'refunded_amount', 'processing_fee', 'net_distributable', 'platform_share', 'instructor_share')
           END AS known,
           if(scope IN ('event', 'moved_in', 'pace'), named_event IS NOT NULL, summed IS NOT NULL) AS found,
           CASE WHEN known AND found THEN CASE measure WHEN 'first_sale_days_before' THEN first_sale_days_before
                WHEN 'days_before_at_sellout' THEN days_before_at_sellout WHEN 'sold_out' THEN sold_out::INT
                ELSE round(coalesce(summed, 0), 6) END END AS actual
    FROM named p
    LEFT JOIN sums USING (pin_id)
    LEFT JOIN pace_milestones m ON m.event_key = named_event
    LEFT JOIN event_economics e ON e.event_key = named_event
)
SELECT * EXCLUDE (known, found), round(actual - expected, 6) AS difference,
       CASE WHEN NOT known THEN 'unknown_measure'
            WHEN NOT found THEN if(scope = 'period' AND subject IN ('legacy', 'current'), 'no_orders', 'missing')
            WHEN expected IS NOT DISTINCT FROM actual OR abs(difference) <= tolerance THEN 'ok'
            ELSE 'outside_tolerance' END AS verdict,
       verdict IN ('ok', 'no_orders') AS passed
FROM compared
