SELECT area, changed_at::DATE - back::INT AS window_start, count(*) AS reports
FROM changes, range(7) AS days (back)
WHERE op = 'insert' AND area IS NOT NULL AND sent_at <= changed_at + INTERVAL 72 HOURS
GROUP BY area, window_start
