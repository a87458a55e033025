-- Refunds, disputes and fees per paid line.
SELECT order_item_key, round(refunded_amount, 6) AS refunded_amount, refund_by_status,
       round(disputed_amount, 6) AS disputed_amount, round(processing_fee, 6) AS processing_fee, fee_source,
       is_cancelled
FROM unrounded_line_deductions
