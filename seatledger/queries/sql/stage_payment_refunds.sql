-- The processor's current refund objects.
SELECT object_id AS refund_id, to_timestamp(created) AS created_at, try_cast(j->>'amount' AS BIGINT) / 100 AS amount,
       j->>'currency' AS currency, j->>'status' AS status, j->>'reason' AS reason,
       coalesce(j->>'$.charge.id', j->>'charge') AS charge_id,
       coalesce(j->>'$.payment_intent.id', j->>'payment_intent') AS payment_intent_id
FROM current_payment_objects
WHERE entity = 'refunds'
