WITH best AS (
  SELECT place, lat, lon, count(*) AS support
  FROM reports WHERE valid_point
  GROUP BY place, lat, lon
  QUALIFY row_number() OVER (PARTITION BY place ORDER BY support DESC, lat, lon) = 1
)
SELECT dr_no, place AS address, best.lat, best.lon, coalesce(support, 0) AS support
FROM reports LEFT JOIN best USING (place)
WHERE NOT valid_point
