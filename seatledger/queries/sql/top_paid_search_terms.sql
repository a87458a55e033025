-- The twelve costliest search terms of the last week.
SELECT row_number() OVER (ORDER BY coalesce(sum(cost_micros), 0) DESC, search_term) AS place, search_term,
       coalesce(sum(cost_micros), 0) / 1e6 AS cost, coalesce(sum(clicks), 0)::BIGINT AS clicks,
       coalesce(sum(conversions), 0) AS conversions
FROM ad_reports
WHERE report = 'search_terms' AND search_term IS NOT NULL
  AND report_date BETWEEN DATE '2026-11-03' AND DATE '2026-11-09'
GROUP BY search_term
QUALIFY place <= 12
