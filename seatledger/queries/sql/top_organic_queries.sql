-- Each site's ten most clicked queries.
WITH recent AS (
    SELECT * FROM search_daily_facts
    WHERE dimension_set = 'page_query'
    QUALIFY max(report_date) OVER (PARTITION BY property) - report_date < 28
)
SELECT property, row_number() OVER (PARTITION BY property ORDER BY sum(clicks) DESC, search_query) AS place,
       search_query, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
FROM recent
GROUP BY property, search_query
QUALIFY place <= 10
