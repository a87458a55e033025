-- Running totals per event and day.
WITH sales AS (
    SELECT event_key, sale_date AS snapshot_date, sum(net_seats)::BIGINT AS seats, sum(platform_share) AS share,
           sum(realized_revenue - refunded_amount - disputed_amount) AS revenue
    FROM ticket_bookings
    GROUP BY ALL
), days AS (
    SELECT event_key, event_date, capacity,
           unnest(generate_series(0, greatest(60, event_date - min(snapshot_date)))) AS days_until_event
    FROM unified_events
    JOIN event_supply USING (event_key)
    LEFT JOIN sales USING (event_key)
    WHERE event_date IS NOT NULL
    GROUP BY event_key, event_date, capacity
)
SELECT event_key, snapshot_date, days_until_event, coalesce(seats, 0) AS seats_sold, coalesce(spent, 0) AS ad_spend,
       (sum(seats_sold) OVER so_far)::BIGINT AS cumulative_seats,
       round(sum(coalesce(revenue, 0)) OVER so_far, 6) AS cumulative_net_revenue,
       round(sum(coalesce(share, 0)) OVER so_far, 6) AS cumulative_platform_share,
       sum(ad_spend) OVER so_far AS cumulative_ad_spend,
       if(capacity > 0, greatest(capacity - cumulative_seats, 0), NULL) AS remaining_capacity,
       if(capacity > 0, least(cumulative_seats / capacity, 1), NULL) AS pct_sold,
       snapshot_date IN (SELECT report_date FROM ad_spend_allocation) AS has_spend_data
FROM (SELECT *, event_date - days_until_event::INT AS snapshot_date FROM days)
LEFT JOIN sales USING (event_key, snapshot_date)
LEFT JOIN (SELECT event_key, report_date AS snapshot_date, sum(spend) AS spent FROM ad_spend_allocation GROUP BY ALL)
     USING (event_key, snapshot_date)
WINDOW so_far AS (PARTITION BY event_key ORDER BY snapshot_date)
