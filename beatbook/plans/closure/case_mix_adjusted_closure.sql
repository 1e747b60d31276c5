SELECT year, precinct, count(*) AS cases, count(*) FILTER (closed) AS closed_cases,
  sum(expectation) AS expected_closed,
  closed_cases / nullif(expected_closed, 0) AS closure_ratio
FROM (SELECT *, avg(closed::INT) OVER (PARTITION BY year, crm_cd_desc) AS expectation FROM cases)
GROUP BY year, precinct
