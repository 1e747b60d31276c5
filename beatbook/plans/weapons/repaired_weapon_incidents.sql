-- DuckDB measures edits in bytes, so each pair's characters are first mapped to single bytes.
WITH incidents AS (
  SELECT dr_no, area, lat, lon, regexp_replace(area, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS name
  FROM reports WHERE located AND weapon
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY area_name, lat, lon) = 1
),
options AS (
  SELECT dr_no, area, name, distance_km,
    regexp_replace(division, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS word,
    list_aggregate(list_distinct(string_split(name || word, '')), 'string_agg', '') AS used,
    (SELECT string_agg(chr(i::INT), '') FROM range(1, 128) AS codes (i)) AS bytes
  FROM incidents JOIN station_distances USING (lat, lon)
  WHERE name <> ''
),
chosen AS (
  SELECT *, levenshtein(translate(name, used, bytes), translate(word, used, bytes)) AS edits
  FROM options WHERE edits <= 2
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY edits, word, distance_km) = 1
)
SELECT word AS division, count(*) AS incidents, count(*) FILTER (area <> word) AS respelled,
  count(*) FILTER (distance_km > 50) AS far_off,
  avg(distance_km) FILTER (distance_km <= 50) AS average_distance_km
FROM chosen
GROUP BY word
