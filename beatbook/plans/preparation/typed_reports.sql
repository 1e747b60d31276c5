SELECT source_table, dr_no, reported_on, year AS report_year,
  occurred_on + to_minutes(minute) AS occurred_at,
  area_name, crm_cd_desc, status_desc, vict_age, age, codes AS mo_codes,
  nullif(lat, 0) AS lat, nullif(lon, 0) AS lon
FROM reports
