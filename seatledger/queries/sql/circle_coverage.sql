-- Bookable classes per run and circle.
WITH near AS (
    SELECT *, miles <= radius_miles AS inside
    FROM area_distances
    LEFT JOIN allowed_radius USING (area_key)
    JOIN bookable_inventory USING (latitude, longitude)
    WHERE miles <= radius_miles OR miles <= allowed_miles
), named AS (
    SELECT run_date, area_key, city || ', ' || state AS top_city
    FROM near
    WHERE inside
    GROUP BY run_date, area_key, city, state
    QUALIFY row_number() OVER (PARTITION BY run_date, area_key ORDER BY count(*) DESC, min(arrival)) = 1
)
SELECT run_date, area_key, count(*) FILTER (inside) AS listing_count, top_city,
       if(a.allowed_miles IS NULL, NULL, count(*) FILTER (miles <= a.allowed_miles)) AS allowed_count
FROM (SELECT area_key, unnest((SELECT list(DISTINCT run_date) FROM listings)) AS run_date FROM geo_areas)
LEFT JOIN allowed_radius a USING (area_key)
LEFT JOIN near USING (run_date, area_key)
LEFT JOIN named USING (run_date, area_key)
GROUP BY run_date, area_key, top_city, a.allowed_miles
