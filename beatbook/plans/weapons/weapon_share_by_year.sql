SELECT area, year, count(*) AS reports,
  count(*) FILTER (weapon) AS weapon_reports,
  count(*) FILTER (list_has_any(codes, gun_codes)) AS gun_reports,
  weapon_reports / count(*) AS weapon_share
FROM reports, (SELECT list(code) AS gun_codes FROM codebook WHERE description ILIKE '%gun%')
WHERE area IS NOT NULL AND year IS NOT NULL
GROUP BY area, year
