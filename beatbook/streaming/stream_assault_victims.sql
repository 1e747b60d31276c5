SELECT age_group, count(*) AS victims
FROM last_changes
WHERE op <> 'delete' AND assault AND age IS NOT NULL
GROUP BY age_group
