-- The events of both shops.
WITH in_shop AS (
    SELECT record_key AS event_key, 'cms' AS event_source, j->>'wordpressSourceId' AS legacy_id, j->>'title' AS title,
           j->>'status' AS status, j->>'category' AS category, try_cast(j->>'eventDate' AS DATE) AS event_date,
           j->>'venueKey' AS venue_key, j->>'metroKey' AS metro_key, j->>'instructorKey' AS instructor_key
    FROM shop_objects
    WHERE entity = 'events'
), ticketed AS (
    SELECT event_id, min(title) AS title
    FROM legacy_posts ANTI JOIN in_shop ON legacy_id = event_id::VARCHAR
    WHERE post_type = 'product' AND event_id IS NOT NULL
    GROUP BY event_id
), every_event AS (
    SELECT * FROM in_shop
    UNION ALL
    SELECT 'woo-ev-' || t.event_id, 'woo_archive', t.event_id::VARCHAR, coalesce(p.title, t.title), p.status, NULL,
           p.event_start_date::DATE,
           (SELECT min(venue_key) FROM unified_venues WHERE legacy_id = p.venue_id::VARCHAR), NULL,
           (SELECT min(instructor_key) FROM unified_instructors WHERE legacy_id = p.organizer_id::VARCHAR)
    FROM ticketed t
    LEFT JOIN legacy_posts p ON p.post_id = t.event_id AND p.post_type = 'event'
)
SELECT e.* REPLACE (coalesce(e.metro_key, v.metro_key) AS metro_key),
       if(coalesce(event_date < DATE '2026-06-19', e.legacy_id IS NOT NULL), 'legacy', 'current') AS era
FROM every_event e
LEFT JOIN unified_venues v ON v.venue_key = e.venue_key
