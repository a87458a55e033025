-- The sell-out analysis.
WITH members AS (
    SELECT *, unnest([
        {dimension: 'event_year', group_value: event_year::VARCHAR, needs: 1, belongs: is_public},
        ('event_month', event_month::VARCHAR, 1, is_public AND event_year IN (2024, 2025)),
        ('capacity_band', capacity_band, 1, is_public AND event_year >= 2024),
        ('price_band', price_band, 30,
         is_public AND event_year >= 2024 AND class_type = 'Modern calligraphy' AND capacity BETWEEN 16 AND 20),
        ('market', market, 20, is_public AND event_year >= 2025),
        ('instructor_key', instructor_key, 25, is_public AND event_year >= 2025),
        ('class_type', class_type, 1, is_sold AND event_year >= 2024),
        ('weekday', weekday, 1, is_sold AND event_year >= 2024),
        ('start_hour_local', start_hour_local::VARCHAR, 40, is_sold AND event_year >= 2024)
    ], recursive := true)
    FROM event_segments
)
SELECT dimension, group_value, count(*) AS events, events >= needs AS reportable, count(DISTINCT market) AS markets,
       sum(capacity)::BIGINT AS seats_offered, sum(seats_sold)::BIGINT AS seats_sold,
       sum(seats_sold) / seats_offered AS fill, sum(capacity - seats_sold)::BIGINT AS empty_seats,
       count(*) FILTER (sold_out) / events AS sold_out_share,
       count(*) FILTER (sold_out AND days_before_at_sellout >= 7) / events AS early_7_share,
       count(*) FILTER (sold_out AND days_before_at_sellout >= 14) / events AS early_14_share,
       count(*) FILTER (5 * seats_sold < 2 * capacity) / events AS under_40_share, avg(ticket_price) AS avg_price,
       avg(capacity) AS avg_capacity, sum(platform_share) / seats_offered AS share_per_seat,
       avg(platform_share) AS share_per_event
FROM members
WHERE belongs
GROUP BY dimension, group_value, needs
