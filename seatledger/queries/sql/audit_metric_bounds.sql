-- Headline figures against their bounds.
WITH measured(check_name, metric_value) AS (
    SELECT 'legacy_ticket_share', sum(if(order_type = 'ticket', gross_revenue, 0)) / nullif(sum(gross_revenue), 0)
    FROM unified_orders WHERE era = 'legacy' AND year(business_date) = 2025
    UNION ALL SELECT 'both_eras', count(DISTINCT era) FROM daily_kpis
    UNION ALL SELECT 'current_orders', count(*) FROM unified_orders WHERE era = 'current'
    UNION ALL SELECT 'cross_era_customers', count(*) FROM customer_lifetime WHERE len(eras_seen) = 2
)
SELECT *, CASE check_name WHEN 'legacy_ticket_share' THEN coalesce(metric_value BETWEEN 0.6 AND 0.95, true)
               WHEN 'both_eras' THEN metric_value = 2 WHEN 'current_orders' THEN metric_value > 0
               ELSE metric_value >= 500
                    OR (SELECT count(*) FROM unified_orders WHERE era = 'current') < 1000 END AS passed
FROM measured
