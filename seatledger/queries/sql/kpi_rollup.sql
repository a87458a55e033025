-- Monthly KPIs overall, by channel and by metro.
SELECT date_trunc('month', business_date)::DATE AS month_start, dimension, group_value,
       sum(sessions)::BIGINT AS sessions, sum(orders)::BIGINT AS orders, sum(ticket_orders)::BIGINT AS ticket_orders,
       sum(seats)::BIGINT AS seats, round(sum(net_revenue), 6) AS net_revenue,
       sum(ticket_net_revenue) / nullif(sum(ticket_orders), 0) AS ticket_aov,
       sum(channel_ticket_orders) FILTER (NOT unreliable AND dimension <> 'metro')
           / nullif(sum(sessions) FILTER (NOT unreliable), 0) AS cvr
FROM (SELECT *, unnest(['all', 'channel', 'metro']) AS dimension,
             unnest(['all', channel_group, metro_key]) AS group_value
      FROM daily_kpis)
GROUP BY ALL
