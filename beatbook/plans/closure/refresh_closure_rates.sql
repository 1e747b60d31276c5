SELECT year, area_name AS precinct, count(*) AS cases, count(*) FILTER (closed) AS closed_cases,
  (closed_cases * 200000000 + count(*)) // (2 * count(*)) / 1e6 AS closed_case_rate
FROM (SELECT * FROM reports UNION ALL SELECT * FROM deliveries WHERE well_formed)
WHERE is_case
GROUP BY year, area_name
