-- Yesterday's eight busiest landing pages.
SELECT row_number() OVER (ORDER BY count(DISTINCT session_key) DESC, landing_page_path) AS place, landing_page_path,
       count(DISTINCT session_key) AS sessions, count(*) FILTER (order_type = 'ticket') AS ticket_orders
FROM web_sessions
LEFT JOIN purchase_bridge USING (session_key)
LEFT JOIN unified_orders USING (order_key)
WHERE session_date = DATE '2026-11-09'
GROUP BY landing_page_path
QUALIFY place <= 8
