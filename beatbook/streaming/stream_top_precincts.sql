WITH current_reports AS (
  SELECT * FROM reports ANTI JOIN report_feed USING (dr_no)
  UNION ALL BY NAME
  SELECT * FROM last_changes WHERE op <> 'delete'
)
SELECT year, area_name AS precinct,
  (count(*) FILTER (closed) * 200000000 + count(*)) // (2 * count(*)) / 1e6 AS closed_case_rate,
  row_number() OVER (PARTITION BY year ORDER BY closed_case_rate DESC, precinct)::INT AS rank
FROM current_reports
WHERE is_case
GROUP BY year, area_name
QUALIFY rank <= 3
