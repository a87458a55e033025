-- Seats and money per root before and after its transfers.
WITH before_moves AS (
    SELECT order_key AS root_order_key, sum(coalesce(quantity, 1)) FILTER (product_kind = 'ticket') AS bought,
           sum(line_total) AS revenue, sum(refunded_amount + disputed_amount + processing_fee) AS deducted
    FROM stage_legacy_lines JOIN line_deductions USING (order_item_key)
    GROUP BY ALL
), after_moves AS (
    SELECT coalesce(transfer_root_order_key, order_key) AS root_order_key, min(seats) AS fewest,
           sum(seats) FILTER (transfer_root_order_key IS NULL AND item_type = 'ticket') AS kept,
           sum(seats) FILTER (transfer_root_order_key IS NOT NULL) AS held, sum(realized_revenue) AS revenue,
           sum(refunded_amount + disputed_amount + processing_fee) AS deducted
    FROM order_item_economics
    GROUP BY ALL
)
SELECT root_order_key, coalesce(bought, 0)::BIGINT AS seats_bought, coalesce(kept, 0)::BIGINT AS seats_kept,
       held::BIGINT AS seats_held, round(coalesce(b.revenue, 0), 6) AS source_revenue,
       round(a.revenue, 6) AS modelled_revenue, round(coalesce(b.deducted, 0), 6) AS source_deductions,
       round(a.deducted, 6) AS modelled_deductions,
       abs(source_revenue - modelled_revenue) <= 0.01 AND abs(source_deductions - modelled_deductions) <= 0.01
           AND fewest >= 0 AND coalesce(seats_kept + seats_held = bought, true) AS passed
FROM after_moves a
SEMI JOIN seat_transfers USING (root_order_key)
LEFT JOIN before_moves b USING (root_order_key)
