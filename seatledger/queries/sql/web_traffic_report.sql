-- Sessions, users and tracked purchases for each group of the clickstream report.
WITH visits AS (
    SELECT w.* FROM web_sessions w JOIN sessionize_hits s USING (session_key)
    WHERE s.source IS DISTINCT FROM 'accounts.signin.example'
), fired AS (
    SELECT event_date, transaction_id, coalesce(purchase_revenue, 0) AS revenue, channel_group, landing_page_path
    FROM flatten_hits h
    LEFT JOIN web_sessions ON session_key = h.user_pseudo_id || '.' || session_id
    WHERE event_name = 'purchase' AND transaction_id NOT IN ('', '(not set)', '(other)')
), report_groups(section, group_key, oldest, newest) AS (
    VALUES ('period', 'yesterday', 1, 1), ('period', 'week_ago', 8, 8), ('period', 'last_7', 7, 1),
           ('period', 'prior_7', 14, 8)
    UNION ALL SELECT 'day', (DATE '2026-11-10' - n::INT)::VARCHAR, n, n FROM range(1, 29) ages(n)
    UNION ALL SELECT 'channel', unnest(['Paid Search', 'Paid Social', 'Organic Social', 'Organic Search', 'Email',
                                        'Direct', 'Referral']), 1, 1
    UNION ALL (SELECT 'page', landing_page_path, 1, 1 FROM visits
               WHERE session_date = DATE '2026-11-09' AND landing_page_path IS NOT NULL
               GROUP BY landing_page_path ORDER BY count(*) DESC, landing_page_path LIMIT 8)
), visited AS (
    SELECT section, group_key, count(session_key) AS sessions, count(DISTINCT user_pseudo_id) AS users
    FROM report_groups
    LEFT JOIN visits ON DATE '2026-11-10' - session_date BETWEEN newest AND oldest
     AND group_key = CASE section WHEN 'channel' THEN channel_group WHEN 'page' THEN landing_page_path
                                  ELSE group_key END
    GROUP BY ALL
), bought AS (
    SELECT section, group_key, transaction_id, avg(revenue) AS revenue
    FROM report_groups
    JOIN fired ON DATE '2026-11-10' - event_date BETWEEN newest AND oldest
     AND group_key = CASE section WHEN 'channel' THEN channel_group WHEN 'page' THEN landing_page_path
                                  ELSE group_key END
    GROUP BY ALL
)
SELECT section, group_key, sessions, users, count(transaction_id) AS purchases, coalesce(sum(revenue), 0) AS revenue
FROM visited
LEFT JOIN bought USING (section, group_key)
GROUP BY ALL
