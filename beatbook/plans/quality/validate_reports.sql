SELECT source_table, dr_no, list_filter([
  CASE WHEN regexp_full_match(coalesce(dr_no, ''), '[[:space:]]*') THEN 'number' END,
  CASE WHEN reported_on IS NULL THEN 'date' END,
  CASE WHEN regexp_full_match(coalesce(area_name, ''), '[[:space:]]*') THEN 'area' END,
  CASE WHEN regexp_full_match(coalesce(crm_cd_desc, ''), '[[:space:]]*') THEN 'offense' END,
  CASE WHEN regexp_full_match(coalesce(status_desc, ''), '[[:space:]]*') THEN 'status' END,
  CASE WHEN vict_age IS NOT NULL AND age IS NULL THEN 'age' END,
  CASE WHEN NOT valid_point THEN 'point' END,
  CASE WHEN NOT list_has_all(known, codes) THEN 'code' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM reports, (SELECT coalesce(list(code), []) AS known FROM codebook)
WHERE len(reasons) > 0
