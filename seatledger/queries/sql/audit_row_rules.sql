-- Rows that break an invariant.
SELECT 'net_outside_gross' AS check_name, order_key AS row_key, 'error' AS severity
FROM unified_orders WHERE net_revenue < 0 OR net_revenue > gross_revenue
UNION ALL
SELECT 'shares_off', order_item_key, 'error'
FROM order_item_economics WHERE abs(platform_share + instructor_share - net_distributable) > 0.01
UNION ALL
SELECT 'phantom_left', session_key, 'error'
FROM repair_phantom_referrals
WHERE lower(source) IN ('accounts.signin.example', 'pay.example') OR ends_with(lower(source), '.pay.example')
UNION ALL
SELECT 'phantom_inconsistent', session_key, 'error'
FROM repair_phantom_referrals
WHERE is_phantom
  AND if(source = '(direct)', campaign IS DISTINCT FROM '(direct)', campaign = '(direct)' OR medium = '(none)')
UNION ALL
SELECT 'fee_implausible', order_item_key, 'warn'
FROM order_item_economics
WHERE realized_revenue > 1 AND processing_fee > realized_revenue OR processing_fee < -0.01 AND fee_source <> 'actual'
UNION ALL
SELECT 'fee_still_estimated', order_item_key, 'warn'
FROM ticket_bookings WHERE era = 'current' AND fee_source = 'estimated' AND purchase_date < DATE '2026-11-08'
