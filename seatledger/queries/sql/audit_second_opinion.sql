-- Matched totals against the processor's own figures.
WITH stated AS (
    SELECT ref_kind, order_ref,
           if(ref_kind = 'legacy_id', 'woo-' || order_ref,
              (SELECT min(order_key) FROM stage_shop_orders
               WHERE order_number = o.order_ref AND source = 'webapp'
                 AND status IN ('Paid', 'Partial Refund', 'Refunded'))) AS order_key,
           fees AS stated_fees, refunded AS stated_refunded
    FROM payment_second_opinion o
)
SELECT stated.*, fees AS matched_fees, refunded AS matched_refunded,
       coalesce(round(abs(stated_fees - fees), 6) <= 0.01 AND round(abs(stated_refunded - refunded), 6) <= 0.01, false)
           AS passed
FROM stated
LEFT JOIN order_payment_totals USING (order_key)
