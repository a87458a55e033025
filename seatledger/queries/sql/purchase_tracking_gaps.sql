-- Each day's orders against their purchase hits, and the purchase hits that belong to no paid order.
WITH fired AS (
    SELECT CASE WHEN regexp_full_match(id, '[0-9]+') THEN 'woo-' || id
                WHEN regexp_full_match(id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN id END AS order_key,
           user_pseudo_id || '.' || session_id AS session_key, event_date, purchase_revenue
    FROM (SELECT *, lower(trim(transaction_id, ' ')) AS id FROM flatten_hits WHERE event_name = 'purchase')
), by_order AS (
    SELECT order_key, business_date, gross_revenue, count(f.order_key) AS hits,
           count(DISTINCT f.session_key) AS sessions, sum(purchase_revenue) AS reported,
           order_key IN (SELECT order_key FROM purchase_bridge JOIN repair_phantom_referrals USING (session_key)
                         WHERE is_phantom AND NOT inherited) AS lost_source
    FROM unified_orders LEFT JOIN fired f USING (order_key)
    WHERE business_date >= DATE '2025-01-01'
      AND order_key NOT IN (SELECT order_key FROM transfer_roots WHERE root_order_key IS NOT NULL)
    GROUP BY order_key, business_date, gross_revenue
), both_kinds AS (
    SELECT * FROM by_order
    UNION ALL BY NAME
    SELECT event_date AS business_date, coalesce(purchase_revenue, 0) AS stray
    FROM fired ANTI JOIN unified_orders USING (order_key)
)
SELECT business_date, count(hits) AS orders, count(*) FILTER (hits > 0) AS tracked_orders,
       count(*) FILTER (hits > 1) AS refired_orders, count(*) FILTER (sessions > 1) AS multi_session_orders,
       count(*) FILTER (lost_source) AS lost_source_orders, tracked_orders / nullif(orders, 0) AS tracked_share,
       round(coalesce(sum(k.gross_revenue), 0), 6) AS gross_revenue,
       round(coalesce(sum(k.gross_revenue) FILTER (hits = 0), 0), 6) AS untracked_revenue,
       round(coalesce(sum(reported), 0), 6) AS reported_revenue,
       count(stray) AS stray_hits, round(coalesce(sum(stray), 0), 6) AS stray_revenue
FROM both_kinds k
GROUP BY business_date
