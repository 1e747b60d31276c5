SELECT
  CASE WHEN age < 18 THEN 'child' WHEN age < 25 THEN 'young_adult'
    WHEN age < 65 THEN 'adult' WHEN age >= 65 THEN 'senior' END AS age_group,
  count(*) AS victims
FROM reports
WHERE assault AND vict_age IS NOT NULL
GROUP BY 1
