WITH filings AS (
  SELECT dr_no, area AS filed_in, changed_at AS filed_at FROM changes WHERE op = 'insert'
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at, change_id) = 1
),
followed AS (
  SELECT filed_in AS area,
    min(changed_at) FILTER (closed AND op <> 'delete' AND changed_at >= filed_at) AS closed_at,
    coalesce(closed_at, (SELECT max(changed_at) FROM report_feed))::DATE - filed_at::DATE AS days
  FROM filings JOIN changes USING (dr_no)
  WHERE filed_in IS NOT NULL
  GROUP BY dr_no, filed_in, filed_at
),
steps AS (
  SELECT area, days, count(*) AS n, count(closed_at) AS closings,
    1 - closings / (SELECT count(*) FROM followed WHERE area = f.area AND days >= f.days) AS stays
  FROM followed f
  GROUP BY area, days
)
SELECT area, sum(n)::BIGINT AS cases, sum(closings)::BIGINT AS closed,
  1 - coalesce(product(stays) FILTER (days <= 7), 1) AS within_7_days,
  1 - coalesce(product(stays) FILTER (days <= 30), 1) AS within_30_days,
  1 - coalesce(product(stays) FILTER (days <= 90), 1) AS within_90_days
FROM steps
GROUP BY area
