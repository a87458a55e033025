-- The lead of every seat of a past event, summarised by era and by each of four dimensions.
WITH every_seat AS (
    SELECT b.era, event_key, greatest(days_before_event, 0) AS days, e.metro_key, e.venue_key,
           nullif(e.category, '') AS category, s.weekday, unnest(range(net_seats)) AS seat
    FROM ticket_bookings b JOIN unified_events e USING (event_key) JOIN event_schedule s USING (event_key)
    WHERE net_seats > 0 AND days_before_event IS NOT NULL AND e.event_date < DATE '2026-11-10'
)
SELECT era, dimension, group_value, count(DISTINCT event_key) AS events, count(*) AS seats, avg(days) AS mean_lead_days,
       quantile_disc(days, 0.25) AS p25_days, quantile_disc(days, 0.5) AS p50_days,
       quantile_disc(days, 0.75) AS p75_days,
       avg((days >= 7)::INTEGER) AS early_7_share, avg((days >= 14)::INTEGER) AS early_14_share
FROM every_seat UNPIVOT INCLUDE NULLS (group_value FOR dimension IN (metro_key, venue_key, category, weekday))
GROUP BY ALL
