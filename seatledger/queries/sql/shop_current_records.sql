-- The newest version of every shop record.
SELECT entity, record_key, updated_at, loaded_at, payload,
       count(DISTINCT updated_at) OVER (PARTITION BY entity, record_key) AS versions
FROM shop_log
QUALIFY row_number() OVER (PARTITION BY entity, record_key ORDER BY updated_at DESC, loaded_at DESC) = 1
