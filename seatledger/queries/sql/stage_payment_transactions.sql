-- Current balance transactions with their match keys.
WITH sourced AS (
    SELECT *, j->'source' AS s, j->>'$.source.object' AS kind,
           CASE WHEN kind IN ('charge', 'refund') THEN j->'$.source.metadata' END AS m,
           [CASE WHEN NOT contains(v, '@') THEN v END
            FOR v IN [m->>'CheckoutSessionKey', m->>'AdHocChargeGuid', m->>'OrderNumber', m->>'order_id']] AS keys,
           [regexp_replace(v, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
            FOR v IN [s->>'$.billing_details.email', s->>'receipt_email', m->>'customer_email', m->>'Customer Email']
           ] AS addresses
    FROM current_payment_objects
    WHERE entity = 'balance_transactions'
)
SELECT object_id AS txn_id, to_timestamp(created) AS created_at, j->>'type' AS txn_type,
       j->>'reporting_category' AS reporting_category, try_cast(j->>'amount' AS BIGINT) / 100 AS amount,
       try_cast(j->>'fee' AS BIGINT) / 100 AS fee, try_cast(j->>'net' AS BIGINT) / 100 AS net,
       if(json_type(s) = 'VARCHAR', j->>'source', s->>'id') AS source_id, kind AS source_object,
       CASE WHEN kind = 'charge' THEN s->>'id'
            WHEN kind IN ('refund', 'dispute') THEN coalesce(s->>'$.charge.id', s->>'charge') END AS charge_id,
       lower(keys[1]) AS checkout_session_key, lower(keys[2]) AS adhoc_key, keys[3] AS order_number,
       keys[4] AS legacy_order_id,
       if(kind = 'charge', nullif(regexp_extract(s->>'description', 'Order #?([0-9]+)', 1), ''), NULL) AS order_ref,
       if(kind = 'charge', sha256(lower([v FOR v IN addresses IF v <> ''][1])), NULL) AS customer_hash
FROM sourced
