-- One row per visitor and session id.
WITH grouped AS (
    SELECT user_pseudo_id || '.' || session_id AS session_key, user_pseudo_id, min(event_at) AS session_start_at,
           min(event_date) AS session_date,
           any_value(page_location ORDER BY event_at, page_location) AS landing_page,
           coalesce(max(click_source), any_value(hit_source ORDER BY event_at, hit_source)) AS source,
           coalesce(max(click_medium), any_value(hit_medium ORDER BY event_at, hit_medium)) AS medium,
           coalesce(max(click_campaign), any_value(hit_campaign ORDER BY event_at, hit_campaign)) AS campaign,
           max(gclid) AS gclid, max(ads_campaign_id) AS ads_campaign_id, max(session_engaged) = 1 AS engaged,
           count(*) FILTER (event_name = 'page_view') AS page_views,
           first(COLUMNS(['device_category', 'country'])
                 ORDER BY device_category IS NULL OR country IS NULL, device_category DESC, country DESC),
           max(ads_campaign_name) AS ad_name
    FROM flatten_hits
    WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY user_pseudo_id, session_id
)
SELECT * EXCLUDE (ad_name, is_ad)
         REPLACE (if(is_ad, 'google', source) AS source, if(is_ad, 'cpc', medium) AS medium,
                  if(is_ad, ad_name, campaign) AS campaign)
FROM (SELECT *, gclid IS NOT NULL AND (medium IS NULL OR lower(medium) = 'organic') AS is_ad FROM grouped)
