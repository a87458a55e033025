-- Returns on spend by campaign and by metro.
SELECT *, net_revenue / nullif(spend, 0) AS roas, spend / nullif(orders, 0) AS cpa
FROM (SELECT dimension, platform, group_value, round(sum(spend), 6) AS spend, sum(impressions)::BIGINT AS impressions,
             sum(clicks)::BIGINT AS clicks, sum(sessions)::BIGINT AS sessions, sum(orders)::BIGINT AS orders,
             round(sum(net_revenue), 6) AS net_revenue, round(sum(contribution), 6) AS contribution
      FROM (SELECT *, unnest(['campaign', 'metro']) AS dimension, unnest([campaign_key, metro_key]) AS group_value
            FROM paid_performance)
      GROUP BY ALL)
