WITH streaks AS (
  SELECT year, precinct, row_number() OVER (PARTITION BY precinct, island ORDER BY year) AS streak
  FROM (
    SELECT *, year - row_number() OVER (PARTITION BY precinct ORDER BY year) AS island
    FROM closure_ranking WHERE rank <= 3
  )
)
SELECT this.year, this.precinct, this.closed_case_rate, this.rank,
  previous.closed_case_rate AS previous_rate,
  previous.rank AS previous_rank,
  coalesce(streak, 0)::INT AS top_three_streak
FROM closure_ranking this
LEFT JOIN streaks USING (year, precinct)
LEFT JOIN closure_ranking previous
  ON previous.precinct = this.precinct AND previous.year = this.year - 1
