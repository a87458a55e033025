-- The earliest purchase hit of each tracked order.
SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN 'woo-' || id
            WHEN regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN id END AS order_key,
       user_pseudo_id || '.' || session_id AS session_key, event_at AS purchase_at
FROM (SELECT *, lower(trim(transaction_id, ' ')) AS id FROM flatten_hits WHERE event_name = 'purchase')
WHERE order_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY event_at, session_key NULLS FIRST) = 1
