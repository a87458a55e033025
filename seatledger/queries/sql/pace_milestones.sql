-- Days ahead at which each event reached each milestone.
SELECT event_key, max(days_until_event) FILTER (cumulative_seats > 0) AS first_sale_days_before,
       max(days_until_event) FILTER (pct_sold >= 0.25) AS days_before_at_25pct,
       max(days_until_event) FILTER (pct_sold >= 0.5) AS days_before_at_50pct,
       max(days_until_event) FILTER (pct_sold >= 0.75) AS days_before_at_75pct,
       max(days_until_event) FILTER (pct_sold >= 1) AS days_before_at_sellout
FROM unified_events
LEFT JOIN booking_curve USING (event_key)
GROUP BY event_key
