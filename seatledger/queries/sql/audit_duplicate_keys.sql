-- Keys that occur more than once.
WITH keyed(check_name, key_value) AS (
    SELECT 'legacy_order_id', order_id::VARCHAR FROM legacy_orders
    UNION ALL SELECT 'legacy_line_id', line_id::VARCHAR FROM legacy_lines
    UNION ALL SELECT 'event_legacy_id', legacy_id FROM unified_events
    UNION ALL SELECT 'click_id', gclid FROM ad_reports WHERE report = 'search_clicks'
    UNION ALL SELECT 'social_campaign_day', report_date || '|' || campaign_id
              FROM ad_reports WHERE report = 'social_daily' AND account_id = 'act_own'
    UNION ALL SELECT 'spend_name', concat(report_date, '|', platform, '|', lower(trim(campaign_name, ' ')))
              FROM unified_ad_spend
)
SELECT *, count(*) AS row_count FROM keyed WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
