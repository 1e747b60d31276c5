WITH counts AS (
  SELECT zip_code,
    (SELECT count(*) FROM census WHERE zip_code = z.zip_code) AS census_rows,
    (SELECT count(*) FROM incomes WHERE zip_code = z.zip_code) AS income_rows,
    (SELECT count(*) FROM census WHERE zip_code = z.zip_code AND size > 0) AS usable_census_rows,
    (SELECT count(*) FROM incomes WHERE zip_code = z.zip_code AND income > 0) AS usable_income_rows
  FROM (SELECT zip_code FROM census UNION SELECT zip_code FROM incomes) z
)
SELECT *,
  CASE WHEN census_rows = 0 THEN 'no_census' WHEN income_rows = 0 THEN 'no_income'
    WHEN usable_census_rows = 0 THEN 'bad_size' WHEN usable_income_rows = 0 THEN 'bad_income'
    WHEN usable_census_rows * usable_income_rows > 1 THEN 'multiplied' ELSE 'ok' END AS outcome
FROM counts
