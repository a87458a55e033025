-- The paid orders of both shops.
WITH contents AS (
    SELECT order_key, coalesce(sum(quantity) FILTER (product_kind = 'ticket'), 0)::BIGINT AS seats,
           round(coalesce(sum(line_total) FILTER (product_kind = 'ticket'), 0), 6) AS tickets,
           round(coalesce(sum(line_total) FILTER (product_kind = 'gift_card'), 0), 6) AS gifts,
           round(coalesce(sum(line_total) FILTER (product_kind = 'materials'), 0), 6) AS materials
    FROM stage_legacy_lines
    GROUP BY order_key
), items AS (
    SELECT order_key, count(*) FILTER (item_type = 'ticket') AS seats, bool_or(item_type = 'giftCard') AS has_gift
    FROM unified_order_items
    WHERE era = 'current'
    GROUP BY order_key
), every_order AS (
    SELECT order_key, 'current' AS era, created_at, paid_at, total, billing_zip, coalesce(seats, 0) AS seats,
           CASE WHEN seats > 0 THEN 'ticket' WHEN has_gift THEN 'gift_card' ELSE 'other' END AS order_type,
           (SELECT coalesce(sum(amount), 0)
            FROM refund_facts r WHERE r.order_key = o.order_key AND r.status = 'Succeeded') AS refunded
    FROM stage_shop_orders o
    LEFT JOIN items USING (order_key)
    WHERE source = 'webapp' AND status IN ('Paid', 'Partial Refund', 'Refunded')
    UNION ALL
    SELECT order_key, 'legacy', date_created_gmt, date_paid_gmt, total, billing_postcode, coalesce(seats, 0),
           CASE WHEN seats > 0 AND gifts <= tickets AND materials <= tickets THEN 'ticket'
                WHEN gifts > 0 AND gifts >= materials THEN 'gift_card' WHEN materials > 0 THEN 'materials'
                ELSE 'other' END,
           if(status = 'refunded', total, 0)
    FROM current_legacy_orders
    LEFT JOIN contents USING (order_key)
    WHERE paid AND total >= 0
)
SELECT order_key, era, created_at, timezone('America/New_York', coalesce(paid_at, created_at))::DATE AS business_date,
       order_type, seats, round(total, 6) AS gross_revenue, round(refunded, 6) AS refunded_amount,
       round(total - refunded, 6) AS net_revenue, metro_key AS billing_metro_key
FROM every_order
LEFT JOIN zip_metro_lookup ON zip_code = billing_zip[:5]
