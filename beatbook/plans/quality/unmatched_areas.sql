-- DuckDB measures edits in bytes, so each pair's characters are first mapped to single bytes.
WITH areas AS (
  SELECT area, count(*) AS reports
  FROM reports ANTI JOIN stations ON area = division
  WHERE area IS NOT NULL
  GROUP BY area
),
pairs AS (
  SELECT area, reports, division,
    list_aggregate(list_distinct(string_split(area || division, '')), 'string_agg', '') AS used,
    (SELECT string_agg(chr(i::INT), '') FROM range(1, 128) AS codes (i)) AS bytes
  FROM areas LEFT JOIN stations ON division IS NOT NULL
)
SELECT area, reports, division AS suggested_division,
  levenshtein(translate(area, used, bytes), translate(division, used, bytes))::INT AS edit_distance
FROM pairs
QUALIFY row_number() OVER (PARTITION BY area ORDER BY edit_distance, division) = 1
