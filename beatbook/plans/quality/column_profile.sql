WITH cells AS (
  SELECT 'crime_2010_2019' AS table_name, *
  FROM crime_2010_2019 UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'crime_2020_2025', *
  FROM crime_2020_2025 UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'police_stations', *
  FROM police_stations UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'zip_census', *
  FROM zip_census UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'zip_income', *
  FROM zip_income UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count,
  count(*) FILTER (text IS NULL) AS null_values,
  count(*) FILTER (trimmed = '') AS blank_values,
  count(DISTINCT text) AS distinct_values,
  count(*) FILTER (
    regexp_full_match(trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(TRY_CAST(trimmed AS DOUBLE))
  ) AS number_values,
  count(TRY_CAST(trimmed AS INT)) FILTER (regexp_full_match(trimmed, '[+-]?\d+')) AS integer_values,
  max(length(text))::INT AS max_length,
  CASE count(*) FILTER (trimmed <> '') WHEN 0 THEN 'string' WHEN integer_values THEN 'int'
    WHEN number_values THEN 'double' ELSE 'string' END AS inferred_type
FROM (SELECT *, regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS trimmed FROM cells)
GROUP BY table_name, column_name
