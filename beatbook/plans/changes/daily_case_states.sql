WITH states AS (
  SELECT changed_at::DATE AS day,
    CASE WHEN op = 'delete' THEN 'deleted' WHEN coalesce(status_desc, '') = '' THEN 'unknown'
      WHEN closed THEN 'closed' ELSE 'open' END AS new_state,
    lag(new_state) OVER (PARTITION BY dr_no ORDER BY changed_at, change_id) AS old_state
  FROM changes
  QUALIFY old_state IS DISTINCT FROM new_state
),
flows AS (
  SELECT state, day, count(*) FILTER (state = new_state) AS entered,
    count(*) FILTER (state = old_state) AS exited
  FROM states, unnest([old_state, new_state]) AS either (state)
  WHERE state IS NOT NULL
  GROUP BY state, day
)
SELECT *, (sum(entered - exited) OVER (PARTITION BY state ORDER BY day))::BIGINT AS reports
FROM flows
