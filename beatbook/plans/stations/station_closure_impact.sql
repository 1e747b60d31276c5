SELECT closest.site_lat, closest.site_lon, count(*) AS reports,
  avg(closest.distance_km) AS current_km,
  avg(fallback.distance_km) AS fallback_km,
  max(fallback.distance_km) AS worst_fallback_km
FROM reports
JOIN (FROM site_choices WHERE choice = 1) closest USING (lat, lon)
LEFT JOIN (FROM site_choices WHERE choice = 2) fallback USING (lat, lon)
WHERE valid_point
GROUP BY ALL
