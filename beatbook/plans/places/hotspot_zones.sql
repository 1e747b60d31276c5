WITH RECURSIVE hot AS MATERIALIZED (
  SELECT floor(200 * TRY_CAST(lat_text AS DECIMAL(33, 30)))::INT AS cell_y,
    floor(200 * TRY_CAST(lon_text AS DECIMAL(33, 30)))::INT AS cell_x, count(*) AS n
  FROM reports WHERE valid_point
  GROUP BY 1, 2
  QUALIFY n * count(*) OVER () >= 2 * sum(n) OVER ()
),
touching AS MATERIALIZED (
  SELECT a.cell_y AS y, a.cell_x AS x, b.*
  FROM hot a JOIN hot b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
),
reached AS (
  SELECT *, cell_y AS y, cell_x AS x, n AS other_n FROM hot
  UNION
  SELECT r.cell_y, r.cell_x, r.n, t.cell_y, t.cell_x, t.n
  FROM reached r JOIN touching t USING (y, x)
)
SELECT cell_y, cell_x, n AS reports, min([y, x])[1] AS zone_y, min([y, x])[2] AS zone_x,
  count(*) AS zone_cells, sum(other_n)::BIGINT AS zone_reports
FROM reached
GROUP BY cell_y, cell_x, n
