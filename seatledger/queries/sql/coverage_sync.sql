-- The plan for the newest run.
WITH circles AS (
    SELECT *
    FROM geo_areas
    JOIN circle_coverage USING (area_key)
    LEFT JOIN allowed_radius USING (area_key)
    LEFT JOIN (SELECT run_date, area_key, promote FROM promotion_streaks) USING (run_date, area_key)
    WHERE run_date = (SELECT max(run_date) FROM listings)
), actions AS (
    SELECT unnest([CASE WHEN kind = 'metro' AND status = 'ENABLED' AND listing_count = 0 THEN 'pause'
                        WHEN kind = 'metro' AND status = 'PAUSED' AND sync_paused AND listing_count > 0 THEN 'enable'
                        WHEN kind = 'radius' AND (allowed_miles IS NULL OR allowed_count = 0) THEN 'remove'
                        WHEN round(radius_miles - allowed_miles, 6) > 0.5 THEN 'trim' END,
                   if(promote, 'promote', NULL)]) AS action,
           area_key, latitude, longitude, if(allowed_miles IS NULL, radius_miles, allowed_miles) AS miles,
           if(allowed_miles IS NULL, listing_count, allowed_count) AS listing_count
    FROM circles
    UNION ALL
    SELECT 'add', centre_key, latitude, longitude, miles, listing_count FROM greedy_radius_cover
)
SELECT *, (SELECT arg_max(applied, run_date) FROM inventory_guard) AS applied FROM actions WHERE action IS NOT NULL
