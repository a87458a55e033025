-- Each pool of spend split over the events that sold that day.
WITH pools AS (
    SELECT report_date, platform, metro_key, sum(spend) AS pool FROM campaign_metro_map WHERE spend <> 0 GROUP BY ALL
), selling AS (
    SELECT event_key, metro_key AS event_metro, sale_date, sum(net_seats) AS sold
    FROM ticket_bookings
    JOIN unified_events USING (event_key)
    WHERE event_date IS NOT NULL
    GROUP BY ALL
    HAVING sold > 0
)
SELECT report_date, platform, metro_key, event_key,
       pool * coalesce(sold / sum(sold) OVER (PARTITION BY report_date, platform, metro_key), 1) AS spend
FROM pools
LEFT JOIN selling ON sale_date = report_date AND (metro_key IS NULL OR metro_key = event_metro)
