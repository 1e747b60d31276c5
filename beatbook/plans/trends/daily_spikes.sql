SELECT area, occurred_on, count(*) AS reports,
  coalesce(sum(count(*)) OVER (
    PARTITION BY area ORDER BY occurred_on
    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
  ), 0)::BIGINT AS previous_reports
FROM reports
WHERE area IS NOT NULL AND occurred_on IS NOT NULL
GROUP BY area, occurred_on
QUALIFY count(*) >= 5 AND 28 * count(*) >= 3 * previous_reports
  AND occurred_on - min(occurred_on) OVER () >= 28
