WITH rates AS (
  SELECT year, precinct,
    closed_cases * 100000000 // cases AS cut,
    closed_cases * 100000000 % cases * 2 - cases AS beyond_half,
    (cut + (beyond_half > 0 OR (beyond_half = 0 AND cut % 2 = 1))::INT) / 1e6 AS rate
  FROM closure_ranking
)
SELECT year,
  row_number() OVER (PARTITION BY year ORDER BY rate DESC, precinct)::INT AS rank,
  concat_ws(chr(9), year, precinct, printf('%.6f', rate), rank) AS line
FROM rates
QUALIFY rank <= 3
