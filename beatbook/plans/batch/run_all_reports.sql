WITH incidents AS (
  SELECT * FROM reports WHERE located AND weapon
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY area_name, lat, lon) = 1
)
SELECT 'assault_victims_by_age_group' AS report,
  count(DISTINCT coalesce(age_group, 'Ηλικιωμένοι')) AS result_rows,
  count(*)::DOUBLE AS measure_total
FROM reports WHERE assault AND vict_age IS NOT NULL
UNION ALL
SELECT 'top_precincts_by_closure', count(*), coalesce(sum(closed_case_rate), 0)
FROM closure_ranking WHERE rank <= 3
UNION ALL
SELECT 'income_per_person', count(*), coalesce(sum(income), 0) FROM personal_incomes
UNION ALL
SELECT 'weapon_incidents_by_division', count(DISTINCT division), count(*)
FROM incidents JOIN division_stations USING (lat, lon, area)
