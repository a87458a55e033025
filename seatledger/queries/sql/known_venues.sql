-- The venues of both shops before they are placed.
WITH in_shop AS (
    SELECT record_key AS venue_key, 'cms' AS venue_source, j->>'wordpressSourceId' AS legacy_id,
           j->>'name' AS venue_name, j->>'city' AS city, j->>'state' AS state,
           try_cast(j->>'latitude' AS DOUBLE) AS latitude, try_cast(j->>'longitude' AS DOUBLE) AS longitude,
           j->>'metroKey' AS metro_key
    FROM shop_objects
    WHERE entity = 'venues'
)
SELECT * FROM in_shop
UNION ALL
SELECT 'woo-venue-' || post_id, 'woo_archive', post_id::VARCHAR, title, city, state, try_cast(latitude AS DOUBLE),
       try_cast(longitude AS DOUBLE), NULL
FROM legacy_posts ANTI JOIN in_shop ON legacy_id = post_id::VARCHAR
WHERE post_type = 'venue'
