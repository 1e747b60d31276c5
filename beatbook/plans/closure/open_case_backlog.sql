SELECT precinct, count(*) AS open_cases,
  count(*) FILTER (days <= 30) AS up_to_30_days,
  count(*) FILTER (days BETWEEN 31 AND 365) AS up_to_365_days,
  count(*) FILTER (days > 365) AS older,
  min(reported_on) AS oldest_reported
FROM (SELECT *, max(reported_on) OVER () - reported_on AS days FROM cases)
WHERE NOT closed
GROUP BY precinct
