-- The alerts of the morning report.
SELECT comparison, metric || '_down' AS alert, prior_value <> 0 AND current_value < 0.75 * prior_value AS fired,
       current_value, prior_value
FROM morning_brief
WHERE metric IN ('sessions', 'orders', 'revenue')
UNION ALL
SELECT comparison, 'zero_orders', visits >= 200 AND purchases = 0, NULL, NULL FROM brief_periods WHERE is_current
UNION ALL
SELECT comparison, 'unreliable_tracking', bool_or(withheld), NULL, NULL FROM brief_periods GROUP BY comparison
