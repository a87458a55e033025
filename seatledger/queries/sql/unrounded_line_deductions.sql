-- Paid lines with their refunds, disputes and fees, before rounding.
SELECT l.*, o.gross_revenue AS order_total, weight * coalesce(disputed, 0) AS disputed_amount,
       coalesce(a.status = 'refunded', false) AND coalesce(refunded, 0) <= 0 AS refund_by_status,
       CASE WHEN refund_by_status THEN greatest(realized_revenue - disputed_amount, 0)
            WHEN l.era = 'legacy' THEN weight * coalesce(refunded, 0) ELSE weight * o.refunded_amount END AS returned,
       CASE WHEN has_charge THEN 'actual' WHEN order_total > 0 THEN 'estimated' ELSE 'none' END AS fee_source,
       CASE fee_source WHEN 'actual' THEN weight * fees
            WHEN 'estimated' THEN weight * (0.029 * sum(realized_revenue) OVER (PARTITION BY l.order_key) + 0.30)
            ELSE 0 END AS processing_fee,
       if(l.era = 'current', coalesce(t.status NOT IN ('Active', 'Paid', 'Used'), false),
          realized_revenue > 0 AND (refund_by_status OR round(realized_revenue - returned, 6) <= 0.005))
           AS is_cancelled,
       returned AS refunded_amount
FROM unrounded_line_revenue l
JOIN unified_orders o ON o.order_key = l.order_key
LEFT JOIN order_payment_totals p ON p.order_key = l.order_key
LEFT JOIN current_legacy_orders a ON a.order_key = l.order_key
LEFT JOIN ticket_facts t ON t.ticket_key = l.ticket_key
