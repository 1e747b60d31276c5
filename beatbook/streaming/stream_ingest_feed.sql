SELECT change_id, dr_no, op, changed_at, reported_on,
  sent_at > changed_at + INTERVAL 24 HOURS AS late
FROM changes
