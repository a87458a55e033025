-- Sessions per stage, found by chaining hits.
WITH steps AS (
    SELECT DISTINCT user_pseudo_id || '.' || session_id AS session_key, event_name AS stage, event_at FROM flatten_hits
), viewed AS (
    SELECT * FROM steps WHERE stage = 'view_item'
), begun AS (
    SELECT s.* FROM steps s JOIN viewed v USING (session_key) WHERE s.stage = 'begin_checkout' AND s.event_at >= v.event_at
), bought AS (
    SELECT s.* FROM steps s JOIN begun b USING (session_key) WHERE s.stage = 'purchase' AND s.event_at >= b.event_at
), counted AS (
    SELECT session_date, channel_group, stage, place,
           count(*) FILTER (place = 0 OR seen) AS sessions_seen, count(*) FILTER (place = 0 OR reached) AS sessions_in_order
    FROM web_sessions
    CROSS JOIN (VALUES (0, 'session'), (1, 'view_item'), (2, 'begin_checkout'), (3, 'purchase')) stages(place, stage)
    LEFT JOIN (SELECT DISTINCT session_key, stage, true AS seen FROM steps) USING (session_key, stage)
    LEFT JOIN (
        SELECT DISTINCT session_key, stage, true AS reached FROM (FROM viewed UNION FROM begun UNION FROM bought)
    ) USING (session_key, stage)
    GROUP BY ALL
)
SELECT * EXCLUDE (place), lag(sessions_in_order) OVER funnel - sessions_in_order AS dropped,
       sessions_in_order / nullif(lag(sessions_in_order) OVER funnel, 0) AS step_rate
FROM counted
WINDOW funnel AS (PARTITION BY session_date, channel_group ORDER BY place)
