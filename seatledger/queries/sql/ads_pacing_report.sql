-- Enabled campaigns with their results and flag.
WITH week AS (
    SELECT campaign_id, cost_micros, clicks, impressions, conversions, conversions_value,
           report_date = DATE '2026-11-09' AS yesterday
    FROM ad_reports
    WHERE report = 'search_stats' AND report_date BETWEEN DATE '2026-11-03' AND DATE '2026-11-09'
)
SELECT campaign_id, campaign_name, budget_micros / 1e6 AS budget,
       coalesce(sum(cost_micros) FILTER (yesterday), 0) / 1e6 AS cost,
       coalesce(sum(clicks) FILTER (yesterday), 0)::BIGINT AS clicks,
       coalesce(sum(impressions) FILTER (yesterday), 0)::BIGINT AS impressions,
       coalesce(sum(conversions) FILTER (yesterday), 0) AS conversions,
       coalesce(sum(conversions_value) FILTER (yesterday), 0) AS conversions_value,
       coalesce(sum(cost_micros), 0) / 1e6 AS cost_7d, coalesce(sum(clicks), 0)::BIGINT AS clicks_7d,
       coalesce(sum(impressions), 0)::BIGINT AS impressions_7d, coalesce(sum(conversions), 0) AS conversions_7d,
       coalesce(sum(conversions_value), 0) AS conversions_value_7d,
       CASE WHEN impressions_7d = 0 THEN 'no_impressions'
            WHEN budget_micros <> 0 AND 100 * coalesce(sum(cost_micros) FILTER (yesterday), 0) >= 95 * budget_micros
                 THEN 'budget_capped'
            WHEN primary_status NOT IN ('ELIGIBLE', 'LEARNING') THEN primary_status END AS flag
FROM current_campaigns
LEFT JOIN week USING (campaign_id)
WHERE status = 'ENABLED'
GROUP BY campaign_id, campaign_name, budget_micros, primary_status
