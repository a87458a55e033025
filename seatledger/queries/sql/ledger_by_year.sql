-- Bookings by year, era and kind.
SELECT year(purchase_date) AS purchase_year, era, booking_kind, count(*) AS bookings,
       sum(net_seats)::BIGINT AS net_seats, round(sum(realized_revenue), 6) AS realized_revenue,
       round(sum(disputed_amount), 6) AS disputed_amount, round(sum(platform_share), 6) AS platform_share
FROM ticket_bookings
GROUP BY ALL
