SELECT * EXCLUDE (source_table), source_table, count(*) OVER (PARTITION BY dr_no) AS copies
FROM raw_reports
WHERE dr_no IS NOT NULL
QUALIFY 1 = row_number() OVER (
  PARTITION BY dr_no
  ORDER BY source_table DESC, date_rptd, date_occ, time_occ, area_name, crm_cd_desc, mocodes,
    vict_age, vict_sex, premis_desc, status_desc, address, lat, lon
)
