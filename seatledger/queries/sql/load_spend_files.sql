-- The last accepted figures for each platform, day and campaign.
SELECT platform, report_date, campaign_name, sha1(platform || '|' || report_date || '|' || campaign_name) AS record_key,
       spend, impressions, clicks, file_path, file_version
FROM parse_spend_rows
JOIN spend_file_quarantine USING (file_path, file_version)
WHERE status = 'accepted'
QUALIFY row_number() OVER (
    PARTITION BY platform, report_date, campaign_name ORDER BY file_version DESC, file_path DESC, record_no DESC
) = 1
