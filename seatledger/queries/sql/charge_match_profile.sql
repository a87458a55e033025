-- Charges by year and match method.
SELECT *, (fees - 0.30 * charges) / nullif(amount, 0) AS implied_fee_rate,
       charges / sum(charges) OVER (PARTITION BY charge_year) AS year_share
FROM (SELECT year(business_date) AS charge_year, match_method, count(*) AS charges,
             round(coalesce(sum(amount), 0), 2) AS amount, round(coalesce(sum(fee), 0), 2) AS fees
      FROM payment_order_match
      WHERE txn_type IN ('charge', 'payment')
      GROUP BY ALL)
