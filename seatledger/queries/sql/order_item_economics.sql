-- Every paid line after transfers, as the sum of its own amounts and of the moves in and out.
WITH rooted AS (
    SELECT order_item_key, root_order_key, seats_held FROM seat_transfers WHERE root_order_key IS NOT NULL
), entries AS (
    SELECT *, 1 AS sign FROM unrounded_line_deductions ANTI JOIN rooted USING (order_item_key)
    UNION ALL BY NAME
    SELECT *, transfer_item_key AS order_item_key, 1 AS sign FROM unrounded_seat_moves
    UNION ALL BY NAME
    SELECT *, root_item_key AS order_item_key, seats_moved AS seats, -1 AS sign FROM unrounded_seat_moves
), balances AS (
    SELECT order_item_key, sum(sign * seats)::BIGINT AS kept, min(fee_source) AS fee_origin,
           sum(sign * realized_revenue) AS revenue, sum(sign * discount) AS discounted,
           sum(sign * refunded_amount) AS refunds, sum(sign * disputed_amount) AS disputes,
           sum(sign * processing_fee) AS fees, revenue - refunds - disputes - fees AS net
    FROM entries
    GROUP BY order_item_key
)
SELECT order_item_key, order_key, era, item_type, event_key,
       CASE WHEN seats_held > 0 THEN 'transfer_in' WHEN seats_held IS NOT NULL THEN 'transfer_superseded'
            WHEN era = 'legacy' AND order_total = 0
                 AND order_key NOT IN (SELECT order_key FROM transfer_roots WHERE root_order_key IS NOT NULL)
                 AND bool_or(item_type = 'ticket' AND base > 0) OVER (PARTITION BY order_key) THEN 'unpaid_zero_total'
            ELSE 'purchase' END AS booking_kind,
       root_order_key AS transfer_root_order_key, coalesce(seats_held, kept) AS seats,
       round(coalesce(revenue, 0), 6) AS realized_revenue, round(coalesce(discounted, 0), 6) AS discount,
       round(coalesce(refunds, 0), 6) AS refunded_amount, round(coalesce(disputes, 0), 6) AS disputed_amount,
       round(coalesce(fees, 0), 6) AS processing_fee, coalesce(fee_origin, 'none') AS fee_source,
       round(coalesce(net, 0), 6) AS net_distributable, round(0.4 * coalesce(net, 0), 6) AS platform_share,
       round(0.6 * coalesce(net, 0), 6) AS instructor_share
FROM unrounded_line_deductions
LEFT JOIN rooted USING (order_item_key)
LEFT JOIN balances USING (order_item_key)
