WITH areas AS (
  SELECT *,
    sum(population) OVER (ORDER BY income, zip_code) - population AS poorer,
    sum(population) OVER () AS everyone,
    sum(population * income) OVER () AS all_earned
  FROM (SELECT zip_code, max(income) AS income FROM personal_incomes GROUP BY zip_code)
  JOIN populations USING (zip_code)
)
SELECT (1 + 10 * poorer // everyone)::INT AS decile,
  count(*) AS zip_codes,
  sum(areas.population)::BIGINT AS population,
  sum(areas.population * income) / sum(areas.population) AS mean_income,
  sum(areas.population * income) / any_value(all_earned) AS income_share
FROM areas
GROUP BY decile
