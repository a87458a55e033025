-- Each order's fees, refunds and disputes.
SELECT order_key, round(coalesce(sum(t.fee), 0), 2) AS fees,
       round(coalesce(0 - sum(t.amount) FILTER (t.txn_type IN ('refund', 'payment_refund', 'refund_failure')), 0), 2)
           AS refunded,
       round(coalesce(0 - sum(t.amount) FILTER (reporting_category IN ('dispute', 'dispute_reversal')), 0), 2)
           AS disputed,
       coalesce(bool_or(source_object = 'charge'), false) AS has_charge
FROM payment_order_match
JOIN stage_payment_transactions t USING (txn_id)
WHERE order_key IS NOT NULL
GROUP BY order_key
