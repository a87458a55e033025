-- The last bookable row of each class in each run.
SELECT run_date, listing_key, latitude, longitude,
       regexp_replace(coalesce(COLUMNS(['city', 'state']), ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
       min(fetch_id) OVER same_class AS arrival
FROM listings
WHERE NOT coalesce(is_sold_out, false) AND latitude IS NOT NULL AND longitude IS NOT NULL
WINDOW same_class AS (PARTITION BY run_date, listing_key)
QUALIFY fetch_id = max(fetch_id) OVER same_class
