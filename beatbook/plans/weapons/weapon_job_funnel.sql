WITH incidents AS (
  SELECT * FROM reports WHERE located AND weapon
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY area_name, lat, lon) = 1
),
routed AS (SELECT distance_km FROM incidents JOIN division_stations USING (lat, lon, area)),
stages (stage_no, stage, remaining) AS (
  SELECT 1, 'input', count(*) FROM reports
  UNION ALL SELECT 2, 'located', count(*) FROM reports WHERE located
  UNION ALL SELECT 3, 'weapon', count(*) FROM reports WHERE located AND weapon
  UNION ALL SELECT 4, 'distinct', count(*) FROM incidents
  UNION ALL SELECT 5, 'matched', count(*) FROM routed
  UNION ALL SELECT 6, 'measured', count(distance_km) FROM routed
)
SELECT *, coalesce(lag(remaining) OVER (ORDER BY stage_no) - remaining, 0) AS lost FROM stages
