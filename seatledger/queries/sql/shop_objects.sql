-- Current shop records with their payload as JSON, null if it is unreadable.
SELECT entity, record_key, updated_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
FROM shop_current_records
