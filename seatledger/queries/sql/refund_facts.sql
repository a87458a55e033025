-- Shop refunds with their own date and their order's era.
SELECT record_key AS refund_key, j->>'orderKey' AS order_key, j->>'ticketKey' AS ticket_key, j->>'status' AS status,
       try_cast(j->>'amountCents' AS BIGINT) / 100 AS amount,
       timezone('America/New_York', coalesce(try_cast(j->>'completedAt' AS TIMESTAMPTZ),
                                             try_cast(j->>'createdAt' AS TIMESTAMPTZ)))::DATE AS business_date,
       if(o.source = 'wordpressImport', 'legacy', 'current') AS era
FROM shop_objects
LEFT JOIN stage_shop_orders o ON o.order_key = (j->>'orderKey')
WHERE entity = 'refunds'
