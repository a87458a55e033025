-- Daily spend at each stage against the stage before.
WITH amounts(check_name, report_date, before_step, after_step) AS (
    SELECT 'google_to_core', report_date, cost_micros / 1e6, 0 FROM ad_reports WHERE report = 'search_stats'
    UNION ALL
    SELECT 'meta_to_core', report_date, spend, 0
    FROM ad_reports WHERE report = 'social_daily' AND account_id = 'act_own'
    UNION ALL SELECT platform || '_to_core', report_date, 0, spend FROM unified_ad_spend WHERE platform <> 'pinterest'
    UNION ALL SELECT unnest(['core_to_allocation', 'core_to_mart']), report_date, spend, 0 FROM unified_ad_spend
    UNION ALL SELECT 'core_to_allocation', report_date, 0, spend FROM ad_spend_allocation
    UNION ALL SELECT 'core_to_mart', report_date, 0, spend FROM paid_performance
)
SELECT check_name, report_date, round(coalesce(sum(before_step), 0), 6) AS upstream,
       round(sum(after_step), 6) AS downstream, round(abs(upstream - downstream), 6) <= 0.01 AS passed
FROM amounts
GROUP BY check_name, report_date
