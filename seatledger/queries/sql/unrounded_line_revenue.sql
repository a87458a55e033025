-- Paid lines with their weight and revenue, before rounding.
WITH based AS (
    SELECT order_item_key, order_key, era, item_type, event_key, ticket_key, coalesce(quantity, 1) AS seats,
           if(era = 'current' AND i.status IN ('Transferred', 'Expired'), 0, coalesce(i.line_total, 0)) AS base,
           greatest(base, coalesce(l.subtotal, base)) AS list_value, coalesce(s.discount, 0) AS order_discount,
           coalesce(s.service_fee, 0) AS order_fee
    FROM unified_order_items i
    SEMI JOIN unified_orders USING (order_key, era)
    LEFT JOIN (SELECT order_item_key, subtotal FROM stage_legacy_lines) l USING (order_item_key)
    LEFT JOIN stage_shop_orders s USING (order_key)
)
SELECT *, if(round(sum(base) OVER o, 9) > 0, base / sum(base) OVER o, 1 / count(*) OVER o) AS weight,
       if(era = 'legacy', list_value - base, weight * least(order_discount, greatest(sum(list_value) OVER o, 0)))
           AS discount,
       weight * order_fee AS service_fee, list_value - discount + service_fee AS realized_revenue
FROM based
WINDOW o AS (PARTITION BY order_key)
