SELECT * EXCLUDE (source_table), NULL::BIGINT AS change_id
FROM raw_reports ANTI JOIN report_feed USING (dr_no)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, sent_at, op)
FROM report_feed
QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC, change_id DESC) = 1
  AND op <> 'delete'
