-- Streaks of busy runs per radius.
WITH counted AS (
    SELECT run_date, area_key, allowed_count, applied
    FROM circle_coverage JOIN inventory_guard USING (run_date)
    WHERE allowed_count IS NOT NULL
)
SELECT c.run_date, c.area_key, c.allowed_count,
       least(12, list_position(list(h.allowed_count >= 13 ORDER BY h.run_date DESC) || [false], false) - 1)::BIGINT
           AS streak,
       streak >= 4 AS promote
FROM counted c
JOIN counted h ON h.area_key = c.area_key AND (h.run_date = c.run_date OR h.applied AND h.run_date < c.run_date)
GROUP BY c.run_date, c.area_key, c.allowed_count
