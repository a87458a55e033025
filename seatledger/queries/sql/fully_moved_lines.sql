-- Purchased lines whose every seat went to a transfer.
SELECT order_item_key
FROM order_item_economics
WHERE seats = 0 AND order_item_key IN (SELECT root_item_key FROM unrounded_seat_moves)
