-- Each transfer with the paid order at the top of its chain.
WITH RECURSIVE moves AS (
    SELECT order_id, parent_id
    FROM current_legacy_orders
    WHERE paid AND total = 0 AND parent_id <> 0
      AND order_key IN (SELECT order_key FROM stage_legacy_lines WHERE product_kind = 'ticket' AND line_total > 0)
), walk(order_id, ancestor, depth) AS (
    SELECT order_id, parent_id, 1::BIGINT FROM moves
    UNION ALL
    SELECT walk.order_id, moves.parent_id, depth + 1 FROM walk JOIN moves ON moves.order_id = ancestor WHERE depth < 5
), found AS (
    SELECT walk.* FROM walk JOIN current_legacy_orders o ON o.order_id = ancestor WHERE paid AND total > 0
)
SELECT 'woo-' || order_id AS order_key, 'woo-' || parent_id AS parent_order_key, 'woo-' || ancestor AS root_order_key,
       depth
FROM moves
LEFT JOIN found USING (order_id)
