SELECT area, isodow(occurred_on)::INT AS weekday, minute // 60 AS hour, count(*) AS reports,
  count(*) FILTER (weapon) AS weapon_reports,
  count(*) / sum(count(*)) OVER (PARTITION BY area) AS share
FROM reports
WHERE area IS NOT NULL AND occurred_on IS NOT NULL AND minute IS NOT NULL
GROUP BY 1, 2, 3
