-- Spend rows with their longest matching prefix.
SELECT report_date, platform, campaign_key, campaign_name, spend, matched_prefix, metro_key
FROM unified_ad_spend
LEFT JOIN (SELECT unnest(campaign_prefixes) AS matched_prefix, area_key AS metro_key
           FROM geo_areas WHERE kind = 'metro')
       ON campaign_name LIKE matched_prefix || '%'
QUALIFY row_number() OVER (
    PARTITION BY report_date, platform, campaign_key ORDER BY length(matched_prefix) DESC, metro_key, matched_prefix
) = 1
