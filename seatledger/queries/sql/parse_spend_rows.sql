-- The campaign rows of every upload, typed.
WITH typed AS (
    SELECT *, regexp_replace(cell, '[^0-9.,-]', '', 'g') AS bare,
           CASE WHEN regexp_matches(cell, '[()]') THEN NULL
                WHEN bare IN ('', '-', '.', '-.') THEN 0
                WHEN regexp_full_match(bare, '-?(\d{1,3}(,\d{3})+|\d*)(\.\d+)?') THEN replace(bare, ',', '')::DOUBLE
           END AS number,
           CASE WHEN regexp_full_match(cell, '\d{4}-\d\d?-\d\d?') THEN try_strptime(cell, '%Y-%m-%d')
                WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4}') THEN try_strptime(cell, '%m/%d/%Y')
                WHEN regexp_full_match(cell, '\d{4}/\d\d?/\d\d?') THEN try_strptime(cell, '%Y/%m/%d') END::DATE AS day
    FROM spend_csv_cells
    WHERE record_no > 0
)
SELECT file_path, file_version, record_no, platform, max(day) FILTER (field = 'report_date') AS report_date,
       max(cell) FILTER (field = 'campaign_name') AS campaign_name, max(number) FILTER (field = 'spend') AS spend,
       trunc(max(number) FILTER (field = 'impressions'))::BIGINT AS impressions,
       trunc(max(number) FILTER (field = 'clicks'))::BIGINT AS clicks
FROM typed
GROUP BY ALL
HAVING campaign_name <> ''
