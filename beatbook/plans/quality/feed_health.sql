WITH checked AS (
  SELECT sent_at, changed_at,
    (SELECT count(*) FROM report_feed WHERE change_id = c.change_id) AS copies,
    (SELECT min(sent_at) FROM report_feed WHERE dr_no = c.dr_no AND op = 'insert') AS inserted_at,
    EXISTS (FROM raw_reports WHERE dr_no = c.dr_no) AS extracted
  FROM changes c
)
SELECT sent_at::DATE AS sent_on, count(*) AS changes, sum(copies - 1)::BIGINT AS redeliveries,
  count(*) FILTER (sent_at > changed_at + INTERVAL 24 HOURS) AS late,
  count(*) FILTER (NOT extracted AND sent_at < inserted_at) AS overtaking,
  count(*) FILTER (NOT extracted AND inserted_at IS NULL) AS orphans
FROM checked
GROUP BY sent_on
