-- The instructors of both shops.
WITH in_shop AS (
    SELECT record_key AS instructor_key, 'cms' AS instructor_source, j->>'wordpressSourceId' AS legacy_id,
           j->>'name' AS instructor_name, j->>'city' AS city, j->>'state' AS state,
           try_cast(j->>'startDate' AS DATE) AS start_date,
           try_cast(j->>'noLongerTeaches' AS BOOLEAN) AS no_longer_teaches
    FROM shop_objects
    WHERE entity = 'instructors'
)
SELECT * FROM in_shop
UNION ALL
SELECT 'woo-org-' || post_id, 'woo_archive', post_id::VARCHAR, title, city, NULL, start_date, NULL
FROM legacy_posts ANTI JOIN in_shop ON legacy_id = post_id::VARCHAR
WHERE post_type = 'organizer'
