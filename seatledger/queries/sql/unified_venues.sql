-- Venues in their assigned or nearest metro.
SELECT v.* REPLACE (coalesce(metro_key, n.area_key) AS metro_key)
FROM known_venues v
LEFT JOIN nearest_metros n
  ON n.latitude = v.latitude AND n.longitude = v.longitude AND abs(n.latitude) <= 90 AND abs(n.longitude) <= 180
