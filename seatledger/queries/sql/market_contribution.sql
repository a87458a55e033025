-- Contribution by market and month, with unallocated spend apart.
SELECT date_trunc('month', event_date)::DATE AS month_start, coalesce(city, '?') || ', ' || coalesce(state, '?') AS market,
       count(*) AS events, count(ad_spend) AS covered_events, sum(seats_sold)::BIGINT AS seats_sold,
       round(sum(COLUMNS(['platform_share', 'ad_spend', 'contribution'])), 6)
FROM event_economics
JOIN unified_events USING (event_key)
LEFT JOIN unified_venues USING (venue_key)
GROUP BY 1, 2
UNION ALL
SELECT date_trunc('month', report_date)::DATE, '(unallocated)', 0, 0, 0, 0, round(sum(spend), 6), -round(sum(spend), 6)
FROM ad_spend_allocation
WHERE event_key IS NULL
GROUP BY 1
