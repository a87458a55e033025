-- The customer of every order.
WITH direct AS (
    SELECT order_key, nullif(customer_id, 0) AS account,
           (SELECT m.customer_hash
            FROM payment_order_match m JOIN stage_payment_transactions t USING (txn_id)
            WHERE m.order_key = o.order_key AND source_object = 'charge' AND m.customer_hash IS NOT NULL
            ORDER BY created_at DESC, m.customer_hash LIMIT 1) AS charged,
           (SELECT min(customer_hash) FROM stage_shop_orders
            WHERE source = 'wordpressImport' AND legacy_order_id = o.order_id::VARCHAR) AS imported
    FROM current_legacy_orders o
), usual AS (
    SELECT account, coalesce(charged, imported) AS propagated
    FROM direct
    WHERE propagated IS NOT NULL
    GROUP BY account, propagated
    QUALIFY row_number() OVER (PARTITION BY account ORDER BY count(*) DESC, propagated) = 1
), own AS (
    SELECT order_key,
           coalesce(charged, imported, propagated, 'woo-cust-' || sha256('woo-customer:' || account)[:32]) AS hash,
           CASE WHEN charged IS NOT NULL THEN 'stripe' WHEN imported IS NOT NULL THEN 'cms_import'
                WHEN propagated IS NOT NULL THEN 'woo_propagated' ELSE 'woo_surrogate' END AS origin
    FROM direct
    LEFT JOIN usual USING (account)
), every_order AS (
    SELECT own.order_key, if(root.order_key IS NULL, own.hash, root.hash) AS hash,
           if(root.order_key IS NULL, own.origin, 'transfer_parent') AS origin
    FROM own
    LEFT JOIN transfer_roots t ON t.order_key = own.order_key
    LEFT JOIN own root ON root.order_key = t.root_order_key
    UNION ALL
    SELECT order_key, customer_hash, 'cms' FROM stage_shop_orders WHERE source = 'webapp'
)
SELECT order_key, hash AS customer_hash, if(hash IS NULL, 'unresolved', origin) AS identity_source FROM every_order
