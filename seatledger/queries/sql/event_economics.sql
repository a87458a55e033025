-- The outcome of every event.
WITH summed AS (
    SELECT event_key, capacity, if(capacity > 0, capacity, NULL) AS room, coalesce(sum(net_seats), 0)::BIGINT AS sold,
           count(*) FILTER (seats > 0) AS bookings, count(DISTINCT customer_hash) FILTER (seats > 0) AS customers,
           coalesce(sum(realized_revenue), 0) AS revenue, coalesce(sum(net_distributable), 0) AS net,
           coalesce(sum(platform_share), 0) AS share, coalesce(sum(instructor_share), 0) AS paid_out,
           coalesce(sum(processing_fee) FILTER (fee_source = 'actual'), 0) / nullif(round(sum(processing_fee), 6), 0)
               AS actual,
           (SELECT sum(ad_spend) FROM booking_curve c WHERE c.event_key = e.event_key HAVING bool_or(has_spend_data))
               AS spent
    FROM event_supply e
    LEFT JOIN ticket_bookings USING (event_key)
    GROUP BY e.event_key, capacity
)
SELECT event_key, capacity, sold AS seats_sold, bookings, customers, round(revenue, 6) AS realized_revenue,
       round(net, 6) AS net_distributable, round(share, 6) AS platform_share, round(paid_out, 6) AS instructor_share,
       round(actual, 6) AS fee_actual_share, round(sold / room, 6) AS utilisation,
       CASE WHEN 100 * sold < 40 * room THEN '<40' WHEN 100 * sold < 60 * room THEN '40-60'
            WHEN 100 * sold < 80 * room THEN '60-80' WHEN 100 * sold < 95 * room THEN '80-95'
            WHEN room > 0 THEN '95-100' END AS utilisation_band,
       coalesce(sold >= room, false) AS sold_out, 6 * sold::DOUBLE AS materials_estimate, round(spent, 6) AS ad_spend,
       round(share - spent, 6) AS contribution,
       -- These quotients often end on an exact half, which only a decimal rounds reliably.
       round((share / room)::DECIMAL(28, 11), 6)::DOUBLE AS share_per_available_seat,
       round(((share - spent) / room)::DECIMAL(28, 11), 6)::DOUBLE AS contribution_per_available_seat,
       round((share / nullif(sold, 0))::DECIMAL(28, 11), 6)::DOUBLE AS share_per_sold_seat,
       round(((share - spent) / nullif(sold, 0))::DECIMAL(28, 11), 6)::DOUBLE AS contribution_per_sold_seat
FROM summed
