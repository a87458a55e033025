-- Monthly retention by first month.
WITH purchases AS (
    SELECT *, date_trunc('month', min(business_date) OVER (PARTITION BY customer_hash))::DATE AS cohort_month
    FROM first_orders
    JOIN unified_orders USING (order_key)
    WHERE NOT is_transfer AND customer_hash IS NOT NULL AND business_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, business_date) AS months_since,
       count(DISTINCT customer_hash) AS customers, count(*) AS orders,
       round(coalesce(sum(net_revenue), 0), 6) AS net_revenue, cohort_size, customers / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT customer_hash) AS cohort_size FROM purchases GROUP BY ALL)
      USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
