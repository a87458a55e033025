-- The least distance from every known point to the edge of a metro.
SELECT latitude, longitude, min(miles - radius_miles) AS gap FROM area_distances WHERE kind = 'metro' GROUP BY ALL
