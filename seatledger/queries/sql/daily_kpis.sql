-- The KPI mart.
WITH facts AS (
    SELECT * FROM order_attribution WHERE NOT is_transfer
    UNION ALL BY NAME SELECT business_date, era, channel_group, unnest([metro_key, NULL]) AS metro_key
    FROM order_attribution
    UNION ALL BY NAME SELECT session_date AS business_date, era, channel_group, true AS is_session, engaged
    FROM web_sessions
), summed AS (
    SELECT business_date, era, channel_group, metro_key, count(is_session) AS sessions,
           count(*) FILTER (engaged) AS engaged_sessions, count(order_key) AS orders,
           count(*) FILTER (order_type = 'ticket') AS ticket_orders, count(*) FILTER (is_first_order) AS new_customers,
           coalesce(sum(seats), 0)::BIGINT AS seats, round(coalesce(sum(gross_revenue), 0), 6) AS gross_revenue,
           round(coalesce(sum(net_revenue), 0), 6) AS net_revenue,
           round(coalesce(sum(net_revenue) FILTER (order_type = 'ticket'), 0), 6) AS ticket_net_revenue,
           round(coalesce(sum(net_distributable), 0), 6) AS net_distributable,
           round(coalesce(sum(platform_share), 0), 6) AS platform_share
    FROM facts
    GROUP BY ALL
)
SELECT *, if(metro_key IS NULL, sum(ticket_orders) OVER (PARTITION BY business_date, era, channel_group), NULL)::BIGINT
           AS channel_ticket_orders,
       coalesce(business_date BETWEEN DATE '2026-06-19' AND DATE '2026-06-22', false) AS unreliable,
       if(unreliable, NULL, channel_ticket_orders / nullif(sessions, 0)) AS cvr, net_revenue / nullif(orders, 0) AS aov
FROM summed
