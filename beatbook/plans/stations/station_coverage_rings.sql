WITH in_reach AS (
  SELECT *, count(*) OVER (PARTITION BY lat, lon) AS rivals FROM site_choices WHERE distance_km <= 5
)
SELECT site_lat, site_lon,
  count(*) FILTER (distance_km <= 1) AS within_1_km,
  count(*) FILTER (distance_km <= 2) AS within_2_km,
  count(*) FILTER (distance_km <= 5) AS within_5_km,
  count(*) FILTER (rivals = 1) AS only_here
FROM sites
LEFT JOIN (FROM reports JOIN in_reach USING (lat, lon) WHERE valid_point) USING (site_lat, site_lon)
GROUP BY site_lat, site_lon
