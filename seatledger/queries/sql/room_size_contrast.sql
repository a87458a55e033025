-- Small against large rooms per market.
SELECT market, count(*) FILTER (capacity <= 14) AS small_events,
       avg(seats_sold) FILTER (capacity <= 14) AS small_avg_seats,
       avg(sold_out::INT) FILTER (capacity <= 14) AS small_sold_out_share,
       count(*) FILTER (capacity >= 18) AS large_events, avg(seats_sold) FILTER (capacity >= 18) AS large_avg_seats,
       avg(sold_out::INT) FILTER (capacity >= 18) AS large_sold_out_share,
       small_events >= 10 AND large_events >= 10 AS comparable
FROM event_segments
WHERE is_public AND event_year >= 2024
GROUP BY market
