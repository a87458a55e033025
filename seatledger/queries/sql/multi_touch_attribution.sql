-- Each order's credit shared among the channels of its touches.
WITH touches AS (
    SELECT o.business_date, o.net_revenue, o.platform_share, coalesce(t.channel_group, 'Unattributed') AS channel_group,
           row_number() OVER (PARTITION BY order_key ORDER BY t.session_start_at, t.session_key) AS place,
           count(*) OVER (PARTITION BY order_key) AS n
    FROM order_attribution o
    LEFT JOIN web_sessions s USING (session_key)
    LEFT JOIN web_sessions t ON t.user_pseudo_id = s.user_pseudo_id
        AND (t.session_start_at, t.session_key) <= (s.session_start_at, s.session_key)
    WHERE NOT is_transfer
)
SELECT business_date, model, channel_group, sum(weight) AS orders, coalesce(sum(weight * net_revenue), 0) AS net_revenue,
       sum(weight * platform_share) AS platform_share
FROM touches,
     (VALUES ('first_touch', (place = 1)::DOUBLE), ('last_touch', (place = n)::DOUBLE), ('linear', 1 / n)) m(model, weight)
WHERE weight > 0
GROUP BY ALL
