-- The five costliest campaigns that served yesterday, then two flagged ones.
WITH served AS (
    SELECT *, row_number() OVER (ORDER BY cost DESC, campaign_id) AS by_cost
    FROM ads_pacing_report WHERE impressions > 0
)
SELECT row_number() OVER (ORDER BY by_cost) AS place, campaign_id, campaign_name, cost, flag
FROM served
WHERE by_cost <= 5 OR flag IS NOT NULL
QUALIFY place <= 7
