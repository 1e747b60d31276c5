SELECT year AS report_year, coalesce(source_table, file_name) AS source, dr_no, date_rptd, date_occ,
  time_occ, area_name, crm_cd_desc, mocodes, vict_age, vict_sex, premis_desc, status_desc, address,
  lat_text AS lat, lon_text AS lon
FROM typed
WHERE change_id IS NULL
