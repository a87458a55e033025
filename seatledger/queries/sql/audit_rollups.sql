-- Summaries against their facts.
WITH purchases AS (
    SELECT * FROM unified_orders JOIN first_orders USING (order_key) WHERE NOT is_transfer
), of_events AS (
    SELECT * FROM ticket_bookings WHERE event_key IS NOT NULL
), compared(check_name, rollup_value, fact_value, allowance) AS (
    SELECT 'kpi_sessions', sum(sessions)::DOUBLE, (SELECT count(*) FROM web_sessions)::DOUBLE, 0 FROM daily_kpis
    UNION ALL SELECT 'kpi_orders', sum(orders), (SELECT count(*) FROM purchases), 0 FROM daily_kpis
    UNION ALL SELECT 'kpi_ticket_orders', sum(channel_ticket_orders),
                     (SELECT count(*) FROM purchases WHERE order_type = 'ticket'), 0 FROM daily_kpis
    UNION ALL SELECT 'kpi_net_revenue', sum(net_revenue), (SELECT sum(net_revenue) FROM purchases), 0.01 FROM daily_kpis
    UNION ALL SELECT 'kpi_platform_share', sum(platform_share), (SELECT sum(platform_share) FROM ticket_bookings),
                     0.01 * count(DISTINCT business_date) FROM daily_kpis
    UNION ALL SELECT 'event_seats', sum(seats_sold), (SELECT sum(net_seats) FROM of_events), 0 FROM event_economics
    UNION ALL SELECT 'event_revenue', sum(realized_revenue), (SELECT sum(realized_revenue) FROM of_events), 1
              FROM event_economics
    UNION ALL SELECT 'event_platform_share', sum(platform_share), (SELECT sum(platform_share) FROM of_events), 1
              FROM event_economics
    UNION ALL SELECT 'curve_closes', count(*), (SELECT count(event_date) FROM unified_events), 0
              FROM booking_curve c
              WHERE days_until_event = 0
                AND cumulative_seats = (SELECT coalesce(sum(net_seats), 0)
                                        FROM of_events b WHERE b.event_key = c.event_key)
)
SELECT check_name, round(coalesce(rollup_value, 0), 6) AS rollup_value, round(coalesce(fact_value, 0), 6) AS fact_value,
       round(abs(coalesce(rollup_value, 0) - coalesce(fact_value, 0)), 6) <= allowance AS passed
FROM compared
