SELECT area, year,
  row_number() OVER (PARTITION BY area, year ORDER BY count(*) DESC, offense)::INT AS rank,
  offense, count(*) AS reports,
  count(*) / sum(count(*)) OVER (PARTITION BY area, year) AS share
FROM (SELECT area, year, upper(crm_cd_desc) AS offense FROM reports)
WHERE area IS NOT NULL AND year IS NOT NULL AND offense <> ''
GROUP BY area, year, offense
QUALIFY rank <= 5
