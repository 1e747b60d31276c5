WITH totals AS (
  SELECT year, upper(regexp_replace(precinct, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS precinct,
    count(*) AS cases, count(*) FILTER (closed) AS closed_cases
  FROM cases
  GROUP BY 1, 2
),
city AS (SELECT year, sum(closed_cases) / sum(cases) AS share FROM totals GROUP BY year)
SELECT totals.*, (closed_cases * 200000000 + cases) // (2 * cases) / 1e6 AS closed_case_rate,
  (closed_cases + share * 100) / (cases + 100) * 100 AS steadied_rate,
  row_number() OVER (PARTITION BY year ORDER BY steadied_rate DESC, precinct)::INT AS rank
FROM totals JOIN city USING (year)
