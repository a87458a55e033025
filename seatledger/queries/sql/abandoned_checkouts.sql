-- How each checkout ended, and for the abandoned ones the value lost and the customer's next paid order.
WITH records AS (
    SELECT lower(record_key) AS checkout_session_key, try_cast(j->>'createdAt' AS TIMESTAMPTZ) AS created_at,
           j->>'customerHash' AS customer_hash, j->>'eventKey' AS event_key,
           try_cast(j->>'guestCount' AS BIGINT) AS guest_count,
           try_cast(j->>'holdExpiresAt' AS TIMESTAMPTZ) AS hold_expires_at
    FROM shop_objects
    WHERE entity = 'checkout_sessions'
    QUALIFY row_number() OVER (PARTITION BY lower(record_key) ORDER BY updated_at DESC, record_key) = 1
), own_orders AS (
    SELECT *, order_key IN (SELECT order_key FROM unified_orders) AS paid FROM stage_shop_orders WHERE source = 'webapp'
), placed AS (
    SELECT * FROM own_orders
    WHERE checkout_session_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY checkout_session_key ORDER BY paid DESC, updated_at DESC, order_key) = 1
), ended AS (
    SELECT checkout_session_key, order_key, coalesce(r.created_at, o.created_at) AS started_at,
           coalesce(r.customer_hash, o.customer_hash) AS customer_hash, event_key, guest_count,
           CASE WHEN paid THEN 'paid' WHEN hold_expires_at > TIMESTAMPTZ '2026-11-10 12:00:00+00' THEN 'open'
                WHEN order_key IS NOT NULL THEN 'unpaid_order' ELSE 'no_order' END AS outcome,
           total
    FROM records r FULL JOIN placed o USING (checkout_session_key)
)
SELECT e.* EXCLUDE (total),
       if(outcome IN ('paid', 'open'), NULL, round(coalesce(e.total, guest_count * ticket_price), 6)) AS lost_value,
       (SELECT first(n.order_key ORDER BY n.created_at, n.order_key) FROM own_orders n
        WHERE outcome NOT IN ('paid', 'open') AND n.paid AND n.customer_hash = e.customer_hash
          AND n.created_at > e.started_at) AS next_order_key
FROM ended e LEFT JOIN event_supply USING (event_key)
