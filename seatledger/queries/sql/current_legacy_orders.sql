-- The newest copy of every archive order.
SELECT *, 'woo-' || order_id AS order_key, status IN ('completed', 'processing', 'refunded') AS paid
FROM legacy_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY date_updated_gmt DESC) = 1
