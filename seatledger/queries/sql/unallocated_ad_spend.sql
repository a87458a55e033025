-- The spend that no event absorbed.
SELECT report_date, platform, metro_key, spend FROM ad_spend_allocation WHERE event_key IS NULL
