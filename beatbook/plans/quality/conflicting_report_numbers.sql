WITH repeated AS (
  SELECT dr_no, count(*) AS copies, count(DISTINCT source_table) = 2 AS in_both_extracts,
    list(DISTINCT [date_rptd, date_occ, time_occ, area_name, crm_cd_desc, mocodes, vict_age,
      vict_sex, premis_desc, status_desc, address, lat, lon]) AS variants
  FROM raw_reports
  WHERE dr_no IS NOT NULL
  GROUP BY dr_no
  HAVING copies > 1
)
SELECT dr_no, copies, len(variants) AS versions, in_both_extracts,
  list_filter(
    ['date_rptd', 'date_occ', 'time_occ', 'area_name', 'crm_cd_desc', 'mocodes', 'vict_age',
      'vict_sex', 'premis_desc', 'status_desc', 'address', 'lat', 'lon'],
    lambda name, i: len(list_filter(variants, lambda v: v[i] IS DISTINCT FROM variants[1][i])) > 0
  ) AS differing_columns
FROM repeated
