WITH RECURSIVE occurrences AS (
  SELECT dr_no, crm_cd_desc, occurred_on, lat, lon, codes FROM reports
  WHERE valid_point AND crm_cd_desc <> '' AND len(codes) >= 3
),
links AS MATERIALIZED (
  SELECT DISTINCT a.dr_no, b.dr_no AS other
  FROM occurrences a JOIN occurrences b USING (crm_cd_desc)
  WHERE a.dr_no <> b.dr_no
    AND b.occurred_on BETWEEN a.occurred_on - 10 AND a.occurred_on + 10
    AND len(list_intersect(a.codes, b.codes)) >= 3
    AND 0.5 >= 12742 * asin(least(1, sqrt(
      sin(radians(b.lat - a.lat) / 2) ** 2
      + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    )))
),
reached AS (
  SELECT dr_no, dr_no AS other FROM links
  UNION
  SELECT reached.dr_no, links.other FROM reached JOIN links ON links.dr_no = reached.other
)
SELECT dr_no, min(other) AS series_id, count(*) AS series_size FROM reached GROUP BY dr_no
