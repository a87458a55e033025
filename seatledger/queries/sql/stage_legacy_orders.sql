-- Archive orders, typed.
SELECT order_key, order_id, status, paid AS is_paid, date_created_gmt AS created_at, date_paid_gmt AS paid_at, currency,
       total, discount_total AS discount, nullif(customer_id, 0) AS account_id,
       'woo-' || nullif(parent_id, 0) AS parent_order_key, billing_city, billing_state, billing_postcode AS billing_zip
FROM current_legacy_orders
