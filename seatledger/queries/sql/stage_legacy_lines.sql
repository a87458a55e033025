-- Archive order lines with the kind of their product.
SELECT DISTINCT 'woo-li-' || line_id AS order_item_key, 'woo-' || order_id AS order_key, quantity,
       total AS line_total, subtotal, total / nullif(quantity, 0) AS unit_price,
       p.event_id::VARCHAR AS legacy_event_id,
       CASE WHEN p.event_id IS NOT NULL THEN 'ticket'
            WHEN p.title ILIKE '%gift card%' OR p.title ILIKE '%gift certificate%' THEN 'gift_card'
            WHEN p.post_id IS NOT NULL THEN 'materials' END AS product_kind
FROM legacy_lines
LEFT JOIN legacy_posts p ON p.post_id = product_id AND p.post_type = 'product'
