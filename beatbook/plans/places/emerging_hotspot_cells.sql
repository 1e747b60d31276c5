WITH cells AS (
  SELECT floor(200 * TRY_CAST(lat_text AS DECIMAL(33, 30)))::INT AS cell_y,
    floor(200 * TRY_CAST(lon_text AS DECIMAL(33, 30)))::INT AS cell_x,
    count(*) FILTER (today - reported_on < 365) AS recent_reports, count(*) AS n,
    sum(recent_reports) OVER () / sum(n) OVER () AS share
  FROM reports, current_day
  WHERE valid_point AND today - reported_on BETWEEN 0 AND 365 + 1095 - 1
  GROUP BY 1, 2
)
SELECT cell_y, cell_x, recent_reports, n AS reports, n * share AS expected_reports,
  (recent_reports - expected_reports) / nullif(sqrt(expected_reports * (1 - share)), 0) AS z
FROM cells
WHERE recent_reports >= 5 AND z >= 3
