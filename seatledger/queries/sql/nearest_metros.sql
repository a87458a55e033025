-- The nearest containing metro of every known point that has one.
SELECT latitude, longitude, area_key, miles
FROM area_distances
WHERE kind = 'metro' AND miles <= radius_miles
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY miles, area_key) = 1
