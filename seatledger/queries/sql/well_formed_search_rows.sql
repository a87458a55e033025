-- Search report rows with a known set, complete values and a valid date; missing measures are 0.
SELECT property, dimension_set, dimension_values AS v, names, try_cast(v[1] AS DATE) AS report_date, fetched_at,
       coalesce(clicks, 0) AS clicks, coalesce(impressions, 0) AS impressions, coalesce(ctr, 0) AS ctr,
       coalesce(avg_position, 0) AS avg_position
FROM search_rows
JOIN (VALUES ('totals', ['date']), ('page', ['date', 'page']), ('device_country', ['date', 'device', 'country']),
             ('page_query', ['date', 'page', 'query'])) known(dimension_set, names) USING (dimension_set)
WHERE len(v) = len(names) AND list_count(v) = len(v) AND try_cast(v[1] AS DATE)::VARCHAR = v[1]
