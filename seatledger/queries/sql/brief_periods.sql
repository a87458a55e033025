-- The KPI totals of the four periods of the morning report.
SELECT comparison, is_current, coalesce(bool_or(unreliable), false) AS withheld,
       coalesce(sum(sessions), 0)::DOUBLE AS visits, coalesce(sum(ticket_orders), 0)::DOUBLE AS purchases,
       round(coalesce(sum(net_revenue), 0), 6) AS revenue,
       if(withheld, NULL, coalesce(purchases / nullif(visits, 0), 0)) AS conversion,
       coalesce(sum(ticket_net_revenue) / nullif(purchases, 0), 0) AS ticket_aov
FROM (VALUES ('day', true, 1, 1), ('day', false, 8, 8), ('week', true, 7, 1), ('week', false, 14, 8))
     periods(comparison, is_current, oldest, newest)
LEFT JOIN daily_kpis ON DATE '2026-11-10' - business_date BETWEEN newest AND oldest
GROUP BY comparison, is_current
