WITH quotients AS (
  SELECT zip_code, (income / size)::VARCHAR::DECIMAL(38, 20) AS exact, trunc(exact, 6) AS cut
  FROM census JOIN incomes USING (zip_code)
  WHERE size <> 0 AND income <> 0
)
SELECT zip_code,
  CASE WHEN abs(exact - cut) = 0.0000005 AND cut * 1000000 % 2 = 0 THEN cut
    ELSE round(exact, 6) END::VARCHAR::DOUBLE AS income_per_person
FROM quotients
