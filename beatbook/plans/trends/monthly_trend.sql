WITH counts AS (
  SELECT area, date_trunc('month', reported_on)::DATE AS month_start, count(*) AS n
  FROM reports WHERE area IS NOT NULL AND reported_on IS NOT NULL
  GROUP BY ALL
),
span AS (
  SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS m
  FROM counts
)
SELECT area, month_start, coalesce(n, 0) AS reports,
  (sum(coalesce(n, 0)) OVER (series ROWS 11 PRECEDING))::BIGINT AS trailing_year,
  lag(coalesce(n, 0), 12) OVER series AS year_before
FROM (SELECT DISTINCT area, m AS month_start FROM counts, span)
LEFT JOIN counts USING (area, month_start)
WINDOW series AS (PARTITION BY area ORDER BY month_start)
