-- Shop tickets with their order's era and date.
SELECT record_key AS ticket_key, j->>'orderKey' AS order_key, j->>'eventKey' AS event_key, j->>'status' AS status,
       j->>'transferredFromTicketKey' AS transferred_from_ticket_key,
       if(o.source = 'wordpressImport', 'legacy', 'current') AS era,
       CASE WHEN o.source = 'webapp' AND o.status IN ('Paid', 'Partial Refund', 'Refunded')
            THEN timezone('America/New_York', coalesce(o.paid_at, o.created_at))::DATE END AS business_date
FROM shop_objects
LEFT JOIN stage_shop_orders o ON o.order_key = (j->>'orderKey')
WHERE entity = 'tickets'
