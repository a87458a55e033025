-- The seats and money that pass from purchased lines to transfer lines.
SELECT transfer_item_key, root_item_key, root_order_key, seats_moved,
       round(COLUMNS(['realized_revenue', 'discount', 'refunded_amount', 'disputed_amount', 'processing_fee']), 6)
FROM unrounded_seat_moves
