-- Lifetime figures per customer.
WITH history AS (
    SELECT customer_hash, count(*) AS lifetime_orders, count(*) > 1 AS is_repeat,
           min(o.business_date) AS first_purchase_date, max(o.business_date) AS last_purchase_date,
           list_sort(list(DISTINCT o.era)) AS eras_seen, bool_and(identity_source = 'woo_surrogate') AS is_surrogate,
           first(o.era ORDER BY created_at, order_key) AS first_era,
           nullif(first(channel_group ORDER BY created_at, order_key), 'Unattributed') AS first_order_channel,
           list(o.business_date ORDER BY created_at, order_key)[2]
               - first(o.business_date ORDER BY created_at, order_key) AS days_to_second_order
    FROM first_orders f
    JOIN unified_orders o USING (order_key)
    JOIN order_attribution USING (order_key)
    WHERE customer_hash IS NOT NULL AND NOT f.is_transfer
    GROUP BY customer_hash
), attended AS (
    SELECT b.*, metro_key
    FROM ticket_bookings b
    ANTI JOIN fully_moved_lines USING (order_item_key)
    LEFT JOIN unified_events USING (event_key)
    WHERE booking_kind <> 'transfer_superseded'
), worth AS (
    SELECT customer_hash, count(DISTINCT event_key) AS classes, sum(net_seats)::BIGINT AS seats,
           sum(realized_revenue - refunded_amount - disputed_amount) AS revenue, sum(platform_share) AS share
    FROM attended
    GROUP BY customer_hash
), homes AS (
    SELECT customer_hash, metro_key AS home_metro_key
    FROM attended
    WHERE metro_key IS NOT NULL
    GROUP BY customer_hash, metro_key
    QUALIFY row_number() OVER (
        PARTITION BY customer_hash ORDER BY count(*) DESC, max(purchase_date) DESC, metro_key
    ) = 1
)
SELECT history.*, coalesce(classes, 0) AS lifetime_events, coalesce(seats, 0) AS lifetime_seats,
       round(coalesce(revenue, 0), 6) AS lifetime_net_revenue, round(coalesce(share, 0), 6) AS lifetime_platform_share,
       home_metro_key
FROM history
LEFT JOIN worth USING (customer_hash)
LEFT JOIN homes USING (customer_hash)
