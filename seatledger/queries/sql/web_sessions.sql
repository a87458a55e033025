-- Sessions with their channel.
SELECT session_key, user_pseudo_id, session_start_at, session_date,
       if(session_date < DATE '2026-06-19', 'legacy', 'current') AS era, landing_page_path, r.source, r.medium,
       r.campaign, gclid, ads_campaign_id, engaged, page_views,
       CASE WHEN gclid IS NOT NULL OR m IN ('cpc', 'ppc', 'paidsearch', 'paid_search')
                 AND s IN ('google', 'bing', 'yahoo', 'duckduckgo') THEN 'Paid Search'
            WHEN m IN ('cpc', 'ppc', 'paid', 'paidsocial', 'paid_social', 'paid-social', 'social_paid')
                 THEN 'Paid Social'
            WHEN s IN ('facebook', 'instagram', 'fb', 'ig', 'pinterest', 'tiktok', 'linkedin', 'twitter', 'youtube',
                       'm.social.example') THEN 'Organic Social'
            WHEN m = 'organic' OR s IN ('google', 'bing', 'yahoo', 'duckduckgo', 'ecosia') THEN 'Organic Search'
            WHEN m IN ('email', 'e-mail', 'newsletter') OR s LIKE '%klaviyo%' THEN 'Email'
            WHEN r.source = '(direct)' THEN 'Direct' WHEN m = 'referral' THEN 'Referral' ELSE 'Other'
       END AS channel_group
FROM sessionize_hits
JOIN (SELECT *, lower(source) AS s, lower(medium) AS m FROM repair_phantom_referrals) r USING (session_key)
JOIN landing_url_fields USING (session_key)
