SELECT age_group, count(*) AS victims, printf('(''%s'', %d)', age_group, victims) AS line
FROM reports
WHERE assault AND age IS NOT NULL
GROUP BY age_group
