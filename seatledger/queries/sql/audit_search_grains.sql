-- Detail clicks against total clicks.
SELECT 'query_within_total' AS check_name, property, report_date,
       (sum(clicks) FILTER (dimension_set = 'page_query'))::BIGINT AS detail_clicks,
       coalesce(sum(clicks) FILTER (dimension_set = 'totals'), 0)::BIGINT AS total_clicks,
       detail_clicks <= total_clicks AS passed
FROM search_daily_facts
GROUP BY property, report_date
HAVING detail_clicks IS NOT NULL
UNION ALL
SELECT 'pages_near_total', property, last_date,
       coalesce(sum(clicks) FILTER (dimension_set = 'page'), 0)::BIGINT AS pages,
       (sum(clicks) FILTER (dimension_set = 'totals'))::BIGINT AS site, NOT (site > 0 AND 10 * abs(pages - site) > site)
FROM search_daily_facts
JOIN (SELECT property, max(report_date) AS last_date
      FROM search_daily_facts WHERE dimension_set = 'totals' GROUP BY ALL)
     USING (property)
WHERE last_date - report_date BETWEEN 0 AND 27
GROUP BY property, last_date
