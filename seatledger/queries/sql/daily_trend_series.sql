-- The last 28 days without gaps.
WITH facts AS (
    SELECT DATE '2026-10-13' + n::INT AS report_date FROM range(28) days(n)
    UNION ALL BY NAME SELECT business_date AS report_date, sessions, ticket_orders FROM daily_kpis
    UNION ALL BY NAME SELECT report_date, cost_micros, clicks, conversions FROM ad_reports WHERE report = 'search_stats'
)
SELECT report_date, coalesce(sum(sessions), 0)::BIGINT AS sessions,
       coalesce(sum(ticket_orders), 0)::BIGINT AS ticket_orders, coalesce(sum(cost_micros), 0) / 1e6 AS ad_cost,
       coalesce(sum(clicks), 0)::BIGINT AS ad_clicks, coalesce(sum(conversions), 0) AS ad_conversions
FROM facts
WHERE report_date BETWEEN DATE '2026-10-13' AND DATE '2026-11-09'
GROUP BY report_date
