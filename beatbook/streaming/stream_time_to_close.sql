WITH filings AS (
  SELECT dr_no, area_name AS precinct, changed_at AS filed_at FROM changes WHERE op = 'insert'
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at, change_id) = 1
)
SELECT dr_no, precinct, filed_at,
  min(changed_at) FILTER (closed AND op <> 'delete' AND changed_at >= filed_at) AS closed_at,
  date_sub('second', filed_at, closed_at) AS seconds_to_close
FROM filings JOIN changes USING (dr_no)
GROUP BY dr_no, precinct, filed_at
