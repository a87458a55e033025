-- The metro of each postal code.
SELECT zip_code, area_key AS metro_key, miles AS distance_miles
FROM zip_centroids
LEFT JOIN nearest_metros ON latitude = internal_point_lat AND longitude = internal_point_lon
