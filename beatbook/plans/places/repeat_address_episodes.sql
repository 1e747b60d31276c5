WITH visits AS (
  SELECT place, occurred_on, dr_no FROM reports
  WHERE place IS NOT NULL AND occurred_on IS NOT NULL AND dr_no IS NOT NULL
),
gaps AS (
  SELECT *, occurred_on - lag(occurred_on) OVER (PARTITION BY place ORDER BY occurred_on) AS gap
  FROM (SELECT DISTINCT place, occurred_on FROM visits)
),
episodes AS (
  SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY place ORDER BY occurred_on) AS episode
  FROM gaps
)
SELECT place AS address, min(occurred_on) AS first_day, max(occurred_on) AS last_day,
  count(DISTINCT dr_no) AS reports, count(DISTINCT occurred_on) AS active_days
FROM visits JOIN episodes USING (place, occurred_on)
GROUP BY place, episode
HAVING count(DISTINCT dr_no) >= 3
