SELECT coalesce(age_group, 'Ηλικιωμένοι') AS age_group, count(*) AS victims
FROM reports
WHERE assault AND vict_age IS NOT NULL
GROUP BY 1
