-- The events of the sell-out analysis.
SELECT event_key, year(event_date) AS event_year, event_month, weekday, start_hour_local, venue_key, instructor_key,
       coalesce(city, '?') || ', ' || coalesce(state, '?') AS market, o.capacity, ticket_price, class_type, price_band,
       capacity_band, o.seats_sold, sold_out, platform_share, days_before_at_sellout, o.seats_sold > 0 AS is_sold,
       coalesce(is_sold
                AND class_type IN ('Modern calligraphy', 'Themed / seasonal', 'Brush lettering', 'Kids / family')
                AND ticket_price BETWEEN 55 AND 84 AND o.capacity >= 8 AND city IS NOT NULL, false) AS is_public
FROM unified_events
JOIN event_supply USING (event_key)
JOIN event_schedule USING (event_key)
JOIN event_class_types USING (event_key)
JOIN event_economics o USING (event_key)
JOIN pace_milestones USING (event_key)
LEFT JOIN unified_venues USING (venue_key)
WHERE status = 'publish' AND event_date BETWEEN DATE '2022-01-01' AND DATE '2026-06-18' AND o.capacity > 0
