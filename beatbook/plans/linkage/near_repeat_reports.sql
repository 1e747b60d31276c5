WITH occurrences AS (
  SELECT dr_no, crm_cd_desc, occurred_on, lat, lon FROM reports
  WHERE valid_point AND crm_cd_desc <> ''
),
pairs AS (
  SELECT a.dr_no, b.dr_no AS earlier, a.occurred_on - b.occurred_on AS gap,
    12742 * asin(least(1, sqrt(
      sin(radians(b.lat - a.lat) / 2) ** 2
      + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    ))) AS km
  FROM occurrences a JOIN occurrences b USING (crm_cd_desc)
  WHERE a.dr_no <> b.dr_no AND b.occurred_on BETWEEN a.occurred_on - 14 AND a.occurred_on - 1
)
SELECT dr_no, count(DISTINCT earlier) AS forerunners, min(gap)::INT AS shortest_gap_days,
  min(km) AS nearest_km
FROM pairs
WHERE km <= 0.25
GROUP BY dr_no
