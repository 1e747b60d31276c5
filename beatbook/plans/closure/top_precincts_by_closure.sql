SELECT year, precinct, closed_case_rate, rank FROM closure_ranking WHERE rank <= 3
