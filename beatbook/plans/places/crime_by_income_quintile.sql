WITH areas AS (
  SELECT zip_code, population AS people, count(lat) AS n, count(*) FILTER (weapon) AS armed,
    1 + 5 * (row_number() OVER (ORDER BY income, zip_code) - 1) // count(*) OVER () AS quintile
  FROM (SELECT DISTINCT zip_code FROM centres)
  JOIN populations USING (zip_code)
  JOIN (SELECT zip_code, max(income) AS income FROM personal_incomes GROUP BY 1) USING (zip_code)
  LEFT JOIN (FROM reports JOIN postal_points USING (lat, lon)) USING (zip_code)
  GROUP BY zip_code, population, income
)
SELECT quintile::INT AS quintile, count(*) AS zip_codes, sum(people)::BIGINT AS population,
  sum(n)::BIGINT AS reports, sum(armed)::BIGINT AS weapon_reports,
  1000 * sum(n) / sum(people) AS reports_per_1000,
  1000 * sum(armed) / sum(people) AS weapon_reports_per_1000
FROM areas
GROUP BY quintile
