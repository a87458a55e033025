-- How full each past event of a metro was on each day before it: the values that the pace bands summarise.
SELECT metro_key, days_until_event, list(pct_sold) AS sold
FROM booking_curve
JOIN unified_events USING (event_key)
WHERE pct_sold IS NOT NULL AND days_until_event <= 60 AND event_date < DATE '2026-11-10' AND metro_key IS NOT NULL
GROUP BY ALL
