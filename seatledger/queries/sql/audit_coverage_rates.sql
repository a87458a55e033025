-- Shares of good rows by year or month.
WITH with_fee AS (
    SELECT era, purchase_date, fee_source = 'actual' AS good
    FROM ticket_bookings
    WHERE purchase_date < DATE '2026-11-08' AND fee_source <> 'none'
), judged(check_name, unit, era, day, good) AS (
    SELECT 'orders_matched', 'year', era, business_date, has_charge
    FROM unified_orders LEFT JOIN order_payment_totals USING (order_key)
    WHERE gross_revenue > 0 AND business_date < DATE '2026-11-08'
    UNION ALL SELECT 'fees_actual', 'year', * FROM with_fee
    UNION ALL SELECT 'fees_actual_monthly', 'month', * FROM with_fee WHERE era = 'current'
    UNION ALL
    SELECT 'identity_resolved', 'year', era, business_date, customer_hash NOT LIKE 'woo-cust-%'
    FROM unified_orders JOIN customer_identity USING (order_key)
    WHERE year(business_date) >= 2019
    UNION ALL
    SELECT 'charges_keyed', 'year', 'all', timezone('UTC', created_at)::DATE,
           coalesce(checkout_session_key, order_number, legacy_order_id, order_ref, adhoc_key) IS NOT NULL
    FROM stage_payment_transactions
    WHERE txn_type = 'charge'
    UNION ALL
    SELECT 'totals_agree', 'month', era, business_date,
           round(abs(sum(realized_revenue) - coalesce(total, 0) - coalesce(gift_card_applied, 0)), 6) <= 0.01
    FROM unified_orders JOIN stage_shop_orders USING (order_key) JOIN line_revenue USING (order_key)
    GROUP BY order_key, era, business_date, total, gift_card_applied
)
SELECT check_name, era, date_trunc(unit, day)::DATE AS period_start, count(*) AS row_count,
       count(*) FILTER (good) AS good_count,
       unit = 'month' AND row_count < 50 OR 100 * good_count >= if(era = 'all', 97, 98) * row_count AS passed
FROM judged
GROUP BY check_name, unit, era, period_start
