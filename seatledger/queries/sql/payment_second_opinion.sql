-- Succeeded charges per order number and archive order id.
WITH transactions AS (
    SELECT object_id, created, j->>'type' AS type, try_cast(j->>'fee' AS BIGINT) AS fee, j->'source' AS s,
           if(json_type(s) = 'VARCHAR', j->>'source', s->>'id') AS source_id,
           coalesce(s->>'$.charge.id', s->>'charge') AS refunded_id
    FROM current_payment_objects
    WHERE entity = 'balance_transactions'
), shown AS (
    SELECT source_id, s FROM transactions
    WHERE (s->>'object') = 'charge' AND source_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY created, object_id) = 1
), succeeded AS (
    SELECT s, unnest(['order_number', 'legacy_id']) AS ref_kind,
           unnest([s->>'$.metadata.OrderNumber', s->>'$.metadata.order_id']) AS order_ref,
           (SELECT coalesce(sum(fee), 0) FROM transactions t WHERE t.source_id = c.source_id) AS own_fees,
           (SELECT coalesce(sum(fee), 0) FROM transactions t
            WHERE refunded_id = c.source_id AND type IN ('refund', 'payment_refund') AND (t.s->>'object') = 'refund')
               AS refund_fees
    FROM shown c
    WHERE (s->>'status') = 'succeeded'
)
SELECT ref_kind, order_ref, count(*) AS charges, coalesce(sum(try_cast(s->>'amount' AS BIGINT)), 0) / 100 AS charged,
       coalesce(sum(try_cast(s->>'amount_refunded' AS BIGINT)), 0) / 100 AS refunded,
       sum(own_fees + refund_fees) / 100 AS fees, sum(refund_fees) / 100 AS refund_fee
FROM succeeded
WHERE order_ref IS NOT NULL
GROUP BY ALL
