-- Line amounts added back to their orders.
WITH summed AS (
    SELECT coalesce(transfer_root_order_key, e.order_key) AS order_key, sum(e.realized_revenue) AS line_revenues,
           sum(e.discount) AS line_discounts, sum(service_fee) AS line_service_fees, sum(list_value) AS listed,
           sum(refunded_amount) AS line_refunds, sum(disputed_amount) AS line_disputes, sum(processing_fee) AS line_fees
    FROM order_item_economics e
    JOIN line_revenue USING (order_item_key)
    GROUP BY 1
), compared AS (
    SELECT unnest([
        {measure: 'discount', applies: era = 'current', got: line_discounts,
         wanted: least(coalesce(discount, 0), greatest(listed, 0))},
        ('service_fee', era = 'current', line_service_fees, coalesce(service_fee, 0)),
        ('shop_refund', era = 'current', line_refunds, refunded_amount),
        ('realized_total', era = 'current', line_revenues, coalesce(s.total, 0) + coalesce(gift_card_applied, 0)),
        ('processor_refund', era = 'legacy' AND refunded > 0, line_refunds, refunded),
        ('status_refund', a.status = 'refunded' AND coalesce(refunded, 0) <= 0, line_refunds,
         greatest(line_revenues - line_disputes, 0)),
        ('fee', has_charge, line_fees, fees),
        ('dispute', has_charge IS NOT NULL, line_disputes, disputed)
    ], recursive := true)
    FROM summed
    JOIN unified_orders USING (order_key)
    LEFT JOIN stage_shop_orders s USING (order_key)
    LEFT JOIN current_legacy_orders a USING (order_key)
    LEFT JOIN order_payment_totals USING (order_key)
)
SELECT measure, count(applies) AS orders_checked, count(*) FILTER (round(abs(got - wanted), 6) > 0.01) AS orders_failed,
       round(coalesce(sum(got), 0), 6) AS allocated, round(coalesce(sum(wanted), 0), 6) AS expected
FROM unnest(['discount', 'service_fee', 'shop_refund', 'realized_total', 'processor_refund', 'status_refund', 'fee',
             'dispute']) measures(measure)
LEFT JOIN (SELECT * FROM compared WHERE applies) USING (measure)
GROUP BY measure
