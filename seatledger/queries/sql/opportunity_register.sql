-- What each market could gain.
WITH classes AS (
    SELECT *, sold_out AND days_before_at_sellout >= 7 AS early, capacity - seats_sold AS empty,
           sum(platform_share) FILTER (event_year = 2025) OVER () / sum(seats_sold) FILTER (event_year = 2025) OVER ()
               AS share
    FROM event_segments
    LEFT JOIN room_size_contrast USING (market)
    WHERE is_public AND event_year >= 2025
), of_2025 AS (
    SELECT * FROM classes WHERE event_year = 2025
), chances(opportunity, market, seats, low, high) AS (
    SELECT 'pricing', market, seats_sold, 2 * seats_sold, 4 * seats_sold FROM of_2025 WHERE early
    UNION ALL
    SELECT 'larger_rooms', market, seats_sold, 4 * share, 6 * share
    FROM classes WHERE early AND comparable AND large_avg_seats >= 1.5 * small_avg_seats - 1e-10
    UNION ALL
    SELECT 'underfilled', market, empty, empty * share / 10, empty * share / 10 FROM of_2025 WHERE 5 * seats_sold < 2 * capacity
    UNION ALL
    SELECT 'fourth_quarter', market, empty, empty * share / 10, empty * share / 10 FROM of_2025 WHERE event_month > 9
    UNION ALL
    SELECT 'smaller_rooms', market, empty, NULL, NULL FROM of_2025 WHERE comparable AND large_avg_seats <= small_avg_seats
)
SELECT opportunity, market, count(*) AS events, sum(seats)::BIGINT AS seats, sum(low) AS gain_low, sum(high) AS gain_high
FROM chances
GROUP BY ALL
