-- The hits of the daily shards, flat.
WITH picked AS (
    SELECT *, session_traffic_source_last_click AS click,
           [[p.value FOR p IN event_params IF p.key = name][1]
            FOR name IN ['ga_session_id', 'page_location', 'source', 'medium', 'campaign', 'session_engaged',
                         'transaction_id']] AS v,
           [CASE WHEN lower(trim(t, ' ')) NOT IN ('', '(not set)') THEN t END
            FOR t IN [v[3].string_value, v[4].string_value, v[5].string_value, (click).manual_campaign.source,
                      (click).manual_campaign.medium, (click).manual_campaign.campaign_name,
                      (click).google_ads_campaign.campaign_name]] AS tags
    FROM web_hits
    WHERE regexp_full_match(shard, '\d{8}') AND shard >= '20250101'
)
SELECT user_pseudo_id, v[1].int_value AS session_id, event_name, make_timestamptz(event_timestamp) AS event_at,
       try_strptime(event_date, '%Y%m%d')::DATE AS event_date, v[2].string_value AS page_location,
       tags[1] AS hit_source, tags[2] AS hit_medium, tags[3] AS hit_campaign,
       coalesce(v[6].int_value, try_cast(v[6].string_value AS BIGINT)) AS session_engaged, tags[4] AS click_source,
       tags[5] AS click_medium, tags[6] AS click_campaign, click.google_ads_campaign.campaign_id AS ads_campaign_id,
       tags[7] AS ads_campaign_name, collected_traffic_source.gclid, device.category AS device_category, geo.country,
       coalesce(ecommerce.transaction_id, v[7].string_value) AS transaction_id, ecommerce.purchase_revenue
FROM picked
