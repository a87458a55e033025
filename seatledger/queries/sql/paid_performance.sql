-- The paid-media mart.
WITH brought AS (
    SELECT session_date AS report_date, platform, campaign_key, count(DISTINCT session_key) AS visits,
           count(*) FILTER (NOT is_transfer) AS purchases, sum(seats) FILTER (NOT is_transfer) AS sold,
           sum(net_revenue) FILTER (NOT is_transfer) AS revenue, sum(platform_share) AS share
    FROM session_campaigns
    LEFT JOIN order_attribution USING (session_key)
    GROUP BY ALL
)
SELECT report_date, platform, campaign_key, s.campaign_name, metro_key,
       if(report_date < DATE '2026-06-19', 'legacy', 'current') AS era, s.spend, impressions, clicks,
       coalesce(visits, 0) AS sessions, coalesce(purchases, 0) AS orders, coalesce(sold, 0)::BIGINT AS seats,
       round(coalesce(revenue, 0), 6) AS net_revenue, round(coalesce(share, 0), 6) AS platform_share,
       round(platform_share - s.spend, 6) AS contribution, net_revenue / nullif(s.spend, 0) AS roas,
       s.spend / nullif(orders, 0) AS cpa
FROM unified_ad_spend s
JOIN campaign_metro_map USING (report_date, platform, campaign_key)
LEFT JOIN brought USING (report_date, platform, campaign_key)
