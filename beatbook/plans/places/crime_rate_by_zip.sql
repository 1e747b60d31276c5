SELECT zip_code, count(lat) AS reports, population,
  1000 * count(lat) / population AS reports_per_1000
FROM (SELECT DISTINCT zip_code FROM centres)
LEFT JOIN (FROM reports JOIN postal_points USING (lat, lon)) USING (zip_code)
LEFT JOIN populations USING (zip_code)
GROUP BY zip_code, population
