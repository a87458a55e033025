-- The miles from every known point to the centre of every area.
WITH points AS (
    SELECT latitude, longitude FROM known_venues
    UNION SELECT internal_point_lat, internal_point_lon FROM zip_centroids
    UNION SELECT latitude, longitude FROM listings
    UNION SELECT latitude, longitude FROM geo_areas
)
SELECT p.latitude, p.longitude, a.area_key, a.kind, a.radius_miles,
       2 * 3958.8 * asin(least(1, sqrt(
           sin(radians(p.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(p.latitude)) * sin(radians(p.longitude - a.longitude) / 2) ^ 2
       ))) AS miles
FROM points p
JOIN geo_areas a ON p.latitude IS NOT NULL AND p.longitude IS NOT NULL
