WITH incidents AS (
  SELECT * FROM reports WHERE located AND weapon
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY area_name, lat, lon) = 1
)
SELECT division, count(*) AS incidents, avg(distance_km) AS average_distance_km
FROM incidents JOIN division_stations USING (lat, lon, area)
GROUP BY division
