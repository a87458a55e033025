-- Seats are numbered one by one on both sides of a root and paired by number.
WITH bought AS (
    SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY order_item_key) AS seat_no
    FROM (SELECT *, unnest(range(seats)) FROM unrounded_line_deductions WHERE item_type = 'ticket')
), taken AS (
    SELECT *, row_number() OVER (PARTITION BY root_order_key ORDER BY hold_rank) AS seat_no
    FROM (SELECT *, unnest(range(seats_held)) FROM seat_transfers)
)
SELECT t.order_item_key AS transfer_item_key, b.order_item_key AS root_item_key, root_order_key,
       count(*) AS seats_moved, sum(realized_revenue / b.seats) AS realized_revenue,
       sum(discount / b.seats) AS discount, sum(refunded_amount / b.seats) AS refunded_amount,
       sum(disputed_amount / b.seats) AS disputed_amount, sum(processing_fee / b.seats) AS processing_fee,
       fee_source, refund_by_status
FROM taken t
JOIN bought b ON b.order_key = root_order_key AND b.seat_no = t.seat_no
GROUP BY ALL
