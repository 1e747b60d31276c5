WITH delays AS (
  SELECT upper(crm_cd_desc) AS offense, count(*) AS n,
    list_sort(list((reported_on - occurred_on)::INT)) AS days
  FROM reports
  WHERE crm_cd_desc <> '' AND reported_on >= occurred_on
  GROUP BY offense
)
SELECT offense, n AS reports, days[(50 * n + 99) // 100] AS median_days,
  days[(90 * n + 99) // 100] AS p90_days, days[(99 * n + 99) // 100] AS p99_days,
  days[n] AS max_days
FROM delays
