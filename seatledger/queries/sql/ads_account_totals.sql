-- The account's totals for yesterday and the last week.
WITH budgets AS (
    SELECT max(budget_micros) / 1e6 AS dollars FROM current_campaigns WHERE status = 'ENABLED' GROUP BY budget_id
), periods(period, cost, clicks, impressions, conversions, conversions_value) AS (
    SELECT 'yesterday', coalesce(sum(COLUMNS('^(cost|clicks|impressions|conversions|conversions_value)$')), 0)
    FROM ads_pacing_report
    UNION ALL
    SELECT 'last_7', coalesce(sum(COLUMNS('_7d$')), 0) FROM ads_pacing_report
)
SELECT * REPLACE (clicks::BIGINT AS clicks, impressions::BIGINT AS impressions),
       coalesce(clicks / nullif(impressions, 0), 0) AS ctr, coalesce(cost / nullif(clicks, 0), 0) AS cpc,
       (SELECT coalesce(sum(dollars), 0) FROM budgets) AS daily_budget,
       if(period = 'yesterday', coalesce(cost / (SELECT nullif(sum(dollars), 0) FROM budgets), 0), NULL)
           AS budget_used
FROM periods
