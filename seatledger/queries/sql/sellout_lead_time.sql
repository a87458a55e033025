-- Sold-out public classes by lead time.
SELECT CASE WHEN days = 0 THEN '0' WHEN days <= 3 THEN '1-3' WHEN days <= 7 THEN '4-7' WHEN days <= 14 THEN '8-14'
            WHEN days <= 30 THEN '15-30' ELSE '31+' END AS bucket,
       count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT days_before_at_sellout AS days FROM event_segments WHERE is_public AND sold_out AND event_year >= 2024)
GROUP BY bucket
