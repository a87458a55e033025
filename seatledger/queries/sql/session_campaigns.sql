-- The campaign behind each paid session.
SELECT session_key, 'google' AS platform, session_date,
       coalesce((SELECT campaign_id::VARCHAR FROM ad_reports a WHERE report = 'search_clicks' AND a.gclid = s.gclid
                 ORDER BY report_date DESC, a.campaign_id LIMIT 1), ads_campaign_id) AS campaign_key
FROM web_sessions s
WHERE gclid IS NOT NULL OR ads_campaign_id IS NOT NULL
UNION ALL
SELECT session_key, if(source ILIKE '%pinterest%', 'pinterest', 'meta'), session_date, lower(trim(campaign, ' '))
FROM web_sessions
WHERE channel_group = 'Paid Social' AND campaign IS NOT NULL
