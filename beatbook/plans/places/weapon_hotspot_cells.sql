WITH cells AS (
  SELECT year, floor(200 * TRY_CAST(lat_text AS DECIMAL(33, 30)))::INT AS cell_y,
    floor(200 * TRY_CAST(lon_text AS DECIMAL(33, 30)))::INT AS cell_x, count(*) AS incidents
  FROM reports WHERE weapon AND valid_point AND year IS NOT NULL
  GROUP BY ALL
),
surroundings AS (
  SELECT a.*, sum(b.incidents)::BIGINT AS nearby_incidents
  FROM cells a JOIN cells b
    ON a.year = b.year AND abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
  GROUP BY ALL
)
SELECT year, row_number() OVER (
    PARTITION BY year ORDER BY nearby_incidents DESC, incidents DESC, cell_y, cell_x
  )::INT AS rank, cell_y, cell_x, incidents, nearby_incidents
FROM surroundings
QUALIFY rank <= 10
