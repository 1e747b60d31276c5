WITH filed AS (
  SELECT upper(crm_cd_desc) AS offense, occurred_on, reported_on, reported_on - occurred_on AS days
  FROM reports
  WHERE crm_cd_desc <> '' AND days BETWEEN 0 AND 365
),
usual_days AS (
  SELECT reported_on
  FROM (
    SELECT reported_on, count(*) OVER (ORDER BY reported_on RANGE INTERVAL 27 DAYS PRECEDING) AS n
    FROM (SELECT DISTINCT reported_on FROM filed)
  )
  QUALIFY 2 * n >= median(n) OVER ()
),
delays AS (
  SELECT offense, occurred_on, days, today - occurred_on AS days_ago
  FROM filed, (SELECT max(reported_on) AS today FROM usual_days)
  WHERE reported_on <= today
),
growth AS (
  SELECT offense, recent.days_ago,
    count(*) / nullif(count(*) FILTER (days <= recent.days_ago), 0) AS factor
  FROM (SELECT DISTINCT offense, days_ago FROM delays WHERE days_ago < 365) recent
  JOIN (FROM delays WHERE days_ago >= 365) USING (offense)
  GROUP BY offense, recent.days_ago
)
SELECT offense, date_trunc('month', occurred_on)::DATE AS month_start, count(*) AS reports,
  sum(coalesce(factor, 1) - 1) AS still_expected
FROM delays LEFT JOIN growth USING (offense, days_ago)
WHERE days_ago < 365
GROUP BY offense, month_start
