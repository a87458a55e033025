-- The verdict on each run, one after the other.
WITH RECURSIVE runs AS (
    SELECT run_date, (SELECT count(*) FROM bookable_inventory b WHERE b.run_date = l.run_date) AS inventory,
           row_number() OVER (ORDER BY run_date) AS n
    FROM (SELECT DISTINCT run_date FROM listings) l
), baselines(n, previous_inventory) AS (
    SELECT 1::BIGINT, NULL::BIGINT
    UNION ALL
    SELECT n + 1, if(inventory < 100 OR 2 * inventory < previous_inventory, previous_inventory, inventory)
    FROM baselines JOIN runs USING (n)
)
SELECT run_date, inventory, previous_inventory, reason IS NULL AS applied, reason
FROM (SELECT *, CASE WHEN inventory < 100 THEN 'too_few'
                     WHEN 2 * inventory < previous_inventory THEN 'dropped' END AS reason
      FROM runs JOIN baselines USING (n))
