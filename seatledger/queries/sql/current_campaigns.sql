-- Each search campaign's newest snapshot.
SELECT campaign_id, campaign_name, status, primary_status, budget_id, budget_micros
FROM ad_reports
WHERE report = 'search_campaigns'
QUALIFY row_number() OVER (
    PARTITION BY campaign_id ORDER BY report_date DESC, campaign_name, status, primary_status, budget_id, budget_micros
) = 1
