-- How far each radius may reach.
SELECT area_key, coalesce(gap, radius_miles) AS gap_miles,
       if(gap_miles > 0, round(greatest(10, least(radius_miles, gap_miles)), 1), NULL) AS allowed_miles
FROM geo_areas
LEFT JOIN metro_gaps USING (latitude, longitude)
WHERE kind = 'radius'
