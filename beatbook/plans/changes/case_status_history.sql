WITH states AS (
  SELECT dr_no, changed_at,
    CASE WHEN op = 'delete' THEN 'deleted' WHEN coalesce(status_desc, '') = '' THEN 'unknown'
      WHEN closed THEN 'closed' ELSE 'open' END AS state,
    row_number() OVER (PARTITION BY dr_no ORDER BY changed_at, change_id) AS step,
    step - row_number() OVER (PARTITION BY dr_no, state ORDER BY changed_at, change_id) AS island
  FROM changes
)
SELECT dr_no, (row_number() OVER periods)::INT AS period_no, state,
  min(changed_at) AS valid_from, lead(min(changed_at)) OVER periods AS valid_to,
  count(*) AS changes
FROM states
GROUP BY dr_no, state, island
WINDOW periods AS (PARTITION BY dr_no ORDER BY min(step))
