-- Bookable classes outside every circle.
SELECT * EXCLUDE (arrival)
FROM bookable_inventory
ANTI JOIN (SELECT * FROM area_distances LEFT JOIN allowed_radius USING (area_key)
           WHERE miles <= if(kind = 'metro', radius_miles, allowed_miles)) USING (latitude, longitude)
