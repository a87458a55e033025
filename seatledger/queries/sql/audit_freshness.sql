-- The newest row of each feed.
WITH newest(source_name, newest_at, due) AS (
    SELECT 'sessions', timezone('UTC', max(session_date)::TIMESTAMP), TIMESTAMPTZ '2026-11-07 00:00:00Z'
    FROM web_sessions
    UNION ALL
    SELECT 'shop_orders', max(loaded_at), TIMESTAMPTZ '2026-11-09 12:00:00Z' FROM shop_log WHERE entity = 'orders'
    UNION ALL
    SELECT 'search', max(fetched_at), TIMESTAMPTZ '2026-11-08 12:00:00Z'
    FROM search_rows WHERE dimension_set = 'page_query'
)
SELECT source_name, newest_at, coalesce(newest_at < due, true) AS stale FROM newest
