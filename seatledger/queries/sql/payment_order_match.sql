-- Every balance transaction with its order.
WITH candidates AS (
    SELECT t.*,
           (SELECT order_key FROM stage_shop_orders o
            WHERE source = 'webapp' AND o.checkout_session_key = t.checkout_session_key
            ORDER BY coalesce(status IN ('Paid', 'Partial Refund', 'Refunded'), false) DESC, updated_at DESC, order_key
            LIMIT 1) AS by_session,
           (SELECT order_key FROM stage_shop_orders o WHERE source = 'webapp' AND o.order_number = t.order_number
            ORDER BY updated_at DESC, order_key LIMIT 1) AS by_number
    FROM stage_payment_transactions t
    WHERE source_object = 'charge'
    QUALIFY row_number() OVER (PARTITION BY charge_id ORDER BY created_at, txn_id) = 1
)
SELECT t.txn_id, t.txn_type, t.charge_id, timezone('America/New_York', t.created_at)::DATE AS business_date, t.amount,
       t.fee, coalesce(by_session, by_number, 'woo-' || c.legacy_order_id, 'woo-' || c.order_ref) AS order_key,
       CASE WHEN by_session IS NOT NULL THEN 'checkout_session' WHEN by_number IS NOT NULL THEN 'order_number'
            WHEN c.legacy_order_id IS NOT NULL THEN 'woo_metadata' WHEN c.order_ref IS NOT NULL THEN 'woo_description'
            WHEN c.adhoc_key IS NOT NULL THEN 'adhoc' ELSE 'none' END AS match_method,
       c.customer_hash
FROM stage_payment_transactions t
LEFT JOIN candidates c ON c.charge_id = t.charge_id
