-- New circles, chosen strictly one at a time.
WITH RECURSIVE open_classes AS (
    SELECT b.*, round(greatest(10, least(40, gap)), 1) AS miles
    FROM bookable_inventory b
    SEMI JOIN uncovered_listings USING (run_date, listing_key)
    LEFT JOIN metro_gaps USING (latitude, longitude)
    WHERE run_date = (SELECT max(run_date) FROM listings)
), steps(step, centre, member) AS (
    SELECT 0, a.arrival, b.arrival
    FROM open_classes a
    JOIN open_classes b ON a.miles >= 2 * 3958.8 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ^ 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2)))
    UNION ALL
    SELECT step + 1, centre, member
    FROM steps
    JOIN (SELECT list(member) AS taken FROM steps GROUP BY centre ORDER BY count(*) DESC, centre LIMIT 1)
      ON NOT list_has_any(taken, [centre, member])
), chosen AS (
    SELECT step, centre, count(*) AS listing_count
    FROM steps
    GROUP BY step, centre
    QUALIFY row_number() OVER (PARTITION BY step ORDER BY count(*) DESC, centre) = 1
)
SELECT c.listing_key AS centre_key, c.latitude, c.longitude, c.miles, listing_count, m.city, m.state
FROM chosen
JOIN steps USING (step, centre)
JOIN open_classes c ON c.arrival = centre
JOIN open_classes m ON m.arrival = member
GROUP BY 1, 2, 3, 4, 5, 6, 7
QUALIFY row_number() OVER (PARTITION BY centre_key ORDER BY count(*) DESC, min(m.arrival)) = 1
