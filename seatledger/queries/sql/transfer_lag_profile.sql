-- Transfers by year with quartiles of their lag.
WITH lagged AS (
    SELECT t.*, timezone('America/New_York', transferred_at)::DATE AS moved_on, moved_on - business_date AS days,
           (SELECT sum(realized_revenue) FROM transfer_seat_moves WHERE transfer_item_key = order_item_key) AS revenue
    FROM seat_transfers t
    LEFT JOIN unified_orders o ON o.order_key = root_order_key
)
SELECT year(moved_on) AS transfer_year, count(*) AS transfers, count(*) FILTER (seats_held > 0) AS holding,
       count(*) FILTER (is_superseded) AS superseded, count(*) FILTER (root_order_key IS NULL) AS rootless,
       round(coalesce(sum(revenue), 0), 6) AS moved_revenue, quantile_cont(days, 0.25) AS lag_q1,
       quantile_cont(days, 0.5) AS lag_median, quantile_cont(days, 0.75) AS lag_q3, max(days) AS lag_max
FROM lagged
GROUP BY ALL
