SELECT year, precinct, offense, count(*) AS cases, count(*) FILTER (closed) AS closed_cases,
  (closed_cases * 200000000 + count(*)) // (2 * count(*)) / 1e6 AS closed_case_rate
FROM (SELECT *, coalesce(crm_cd_desc, '') AS offense FROM cases)
GROUP BY CUBE (year, precinct, offense)
HAVING count(*) > 0
