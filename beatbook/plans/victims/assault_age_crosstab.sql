SELECT year, area_name AS precinct,
  count(*) FILTER (age < 18) AS children,
  count(*) FILTER (age BETWEEN 18 AND 24) AS young_adults,
  count(*) FILTER (age BETWEEN 25 AND 64) AS adults,
  count(*) FILTER (age >= 65) AS seniors,
  count(*) FILTER (age IS NULL) AS unknown_age
FROM reports
WHERE assault AND year IS NOT NULL AND area_name <> ''
GROUP BY year, area_name
