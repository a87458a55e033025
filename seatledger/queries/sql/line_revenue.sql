-- Realized revenue per paid line.
SELECT order_item_key, order_key, seats, weight,
       round(COLUMNS(['list_value', 'discount', 'service_fee', 'realized_revenue']), 6)
FROM unrounded_line_revenue
