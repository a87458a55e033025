-- The newest fetch of every payment object, with its body as JSON.
SELECT entity, object_id, created, body, CASE WHEN json_valid(body) THEN body::JSON END AS j
FROM payment_objects
QUALIFY row_number() OVER (PARTITION BY entity, object_id ORDER BY created DESC, fetched_at DESC) = 1
