-- Orders of the same summer weeks in two years.
SELECT year(business_date) AS order_year, era, order_type, count(*) AS orders,
       round(coalesce(sum(gross_revenue), 0), 2) AS gross_revenue
FROM unified_orders
WHERE order_year IN (2025, 2026) AND strftime(business_date, '%m-%d') BETWEEN '06-23' AND '09-17'
GROUP BY ALL
