SELECT age_group, weapon, count(*) AS cases, count(*) FILTER (closed) AS closed_cases,
  (closed_cases * 200000000 + count(*)) // (2 * count(*)) / 1e6 AS closed_case_rate
FROM reports
WHERE assault AND age IS NOT NULL AND status_desc <> ''
GROUP BY age_group, weapon
