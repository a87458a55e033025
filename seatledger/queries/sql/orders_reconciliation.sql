-- Each day's orders and refunds against the processor's.
WITH facts AS (
    SELECT business_date, is_transfer, gross_revenue, has_charge
    FROM unified_orders JOIN first_orders USING (order_key) LEFT JOIN order_payment_totals USING (order_key)
    UNION ALL BY NAME
    SELECT *, txn_type IN ('charge', 'payment') AS is_charge FROM payment_order_match
    UNION ALL BY NAME
    SELECT business_date, amount AS shop_refund FROM refund_facts WHERE status = 'Succeeded'
)
SELECT business_date, if(business_date < DATE '2026-06-19', 'legacy', 'current') AS era,
       count(*) FILTER (NOT is_transfer) AS orders, count(*) FILTER (is_transfer) AS transfer_orders,
       count(*) FILTER (gross_revenue > 0) AS paid_orders,
       count(*) FILTER (gross_revenue > 0 AND has_charge) AS matched_orders,
       round(matched_orders / nullif(paid_orders, 0), 6) AS match_rate,
       round(coalesce(sum(gross_revenue), 0), 6) AS orders_amount, count(*) FILTER (is_charge) AS charges,
       round(coalesce(sum(amount) FILTER (is_charge AND match_method = 'adhoc'), 0), 6) AS adhoc_amount,
       round(coalesce(sum(amount) FILTER (is_charge AND match_method <> 'adhoc'), 0), 6) AS charged_amount,
       round(coalesce(-sum(amount) FILTER (txn_type IN ('refund', 'payment_refund')), 0), 6) AS processor_refunded,
       round(coalesce(sum(fee), 0), 6) AS fees, round(orders_amount - charged_amount, 6) AS variance_amount,
       round(variance_amount / nullif(charged_amount, 0), 6) AS variance_pct,
       if(era = 'current', round(coalesce(sum(shop_refund), 0) - processor_refunded, 6), NULL) AS refund_variance,
       coalesce(era = 'current' AND abs(variance_pct) > 0.01, false) AS flagged
FROM facts
GROUP BY business_date
