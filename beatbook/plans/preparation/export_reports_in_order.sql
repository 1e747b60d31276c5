SELECT row_number() OVER (ORDER BY reported_on, dr_no, area_name, crm_cd_desc) AS entry_no,
  reported_on, dr_no, area_name, crm_cd_desc
FROM reports
