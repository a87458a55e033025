-- Daily spend per campaign on all platforms.
WITH reported AS (
    SELECT report_date, 'google' AS platform, campaign_id::VARCHAR AS campaign_key, c.campaign_name,
           cost_micros / 1e6 AS spend, impressions, clicks
    FROM ad_reports JOIN current_campaigns c USING (campaign_id)
    WHERE report = 'search_stats'
    UNION ALL
    SELECT report_date, 'meta', campaign_id::VARCHAR, trim(campaign_name, ' '), spend, impressions, clicks
    FROM ad_reports
    WHERE report = 'social_daily' AND account_id = 'act_own'
    UNION ALL
    SELECT report_date, platform, lower(campaign_name), campaign_name, spend, impressions, clicks
    FROM load_spend_files
    WHERE platform = 'pinterest'
)
SELECT report_date, platform, campaign_key, min(campaign_name) AS campaign_name,
       round(coalesce(sum(spend), 0), 6) AS spend, coalesce(sum(impressions), 0)::BIGINT AS impressions,
       coalesce(sum(clicks), 0)::BIGINT AS clicks
FROM reported
GROUP BY ALL
