-- Unreadable recent payloads and stale records per entity.
WITH judged AS (
    SELECT l.*, l.loaded_at >= TIMESTAMPTZ '2026-11-07 12:00:00Z' AS recent, c.updated_at < l.updated_at AS stale,
           if(json_valid(l.payload), json_type(l.payload) = 'OBJECT', false) AS is_object
    FROM shop_log l
    JOIN shop_current_records c USING (entity, record_key)
)
SELECT entity, count(*) FILTER (recent) AS recent_rows, count(payload) FILTER (recent AND NOT is_object) AS not_objects,
       count(*) FILTER (recent AND payload IS NULL) AS null_payloads, count(DISTINCT record_key) AS record_keys,
       count(DISTINCT record_key) FILTER (stale) AS stale_keys, not_objects = 0 AND stale_keys = 0 AS passed
FROM judged
GROUP BY entity
