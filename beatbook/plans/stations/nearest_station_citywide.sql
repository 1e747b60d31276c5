WITH assigned AS (
  SELECT site_lat, site_lon, distance_km, NOT EXISTS (
    FROM stations s WHERE s.site_lat = c.site_lat AND s.site_lon = c.site_lon AND division = area
  ) AS is_foreign
  FROM reports JOIN site_choices c USING (lat, lon)
  WHERE weapon AND valid_point AND choice = 1
)
SELECT site_lat, site_lon, count(distance_km) AS incidents,
  count(*) FILTER (is_foreign) AS foreign_incidents, avg(distance_km) AS average_distance_km
FROM sites LEFT JOIN assigned USING (site_lat, site_lon)
GROUP BY site_lat, site_lon
