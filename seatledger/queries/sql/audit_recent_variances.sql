-- Flagged days of the last month.
SELECT business_date, orders_amount, charged_amount, variance_pct
FROM orders_reconciliation
WHERE flagged AND business_date BETWEEN DATE '2026-10-11' AND DATE '2026-11-09'
