-- Yesterday by channel.
SELECT channel_group, coalesce(sum(sessions), 0)::BIGINT AS sessions,
       coalesce(sum(ticket_orders), 0)::BIGINT AS ticket_orders, round(coalesce(sum(net_revenue), 0), 6) AS net_revenue
FROM unnest(['Organic Search', 'Paid Search', 'Paid Social', 'Organic Social', 'Direct', 'Email', 'Referral', 'Other',
             'Unattributed']) channels(channel_group)
LEFT JOIN (SELECT * FROM daily_kpis WHERE business_date = DATE '2026-11-09') USING (channel_group)
GROUP BY channel_group
