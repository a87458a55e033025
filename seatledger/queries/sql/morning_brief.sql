-- The headline comparison.
SELECT comparison, metric, max(figure) FILTER (is_current) AS current_value,
       max(figure) FILTER (NOT is_current) AS prior_value,
       (current_value - prior_value) / nullif(prior_value, 0) AS change,
       CASE WHEN prior_value = 0 AND current_value = 0 THEN 'n/a' WHEN prior_value = 0 THEN 'new' END AS change_note
FROM (SELECT *, unnest(['sessions', 'orders', 'revenue', 'cvr', 'ticket_aov']) AS metric,
             unnest([visits, purchases, revenue, conversion, ticket_aov]) AS figure
      FROM brief_periods)
GROUP BY comparison, metric
