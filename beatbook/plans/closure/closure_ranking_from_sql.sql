SELECT year, precinct, cases, closed_cases, closed_case_rate, rank FROM closure_ranking
