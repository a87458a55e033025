-- Paid orders marked as transfers and first purchases.
SELECT order_key, customer_hash, identity_source, root_order_key AS transfer_root_order_key,
       root_order_key IS NOT NULL AS is_transfer,
       customer_hash IS NOT NULL AND NOT is_transfer
           AND row_number() OVER (PARTITION BY customer_hash, is_transfer ORDER BY created_at, order_key) = 1
           AS is_first_order
FROM unified_orders
LEFT JOIN customer_identity USING (order_key)
LEFT JOIN transfer_roots USING (order_key)
