WITH filed AS (SELECT dr_no, place, occurred_on, crm_cd_desc, vict_age, minute FROM reports)
SELECT a.dr_no, min(b.dr_no) AS duplicate_of, count(DISTINCT b.dr_no) AS matches
FROM filed a JOIN filed b USING (place, occurred_on, crm_cd_desc)
WHERE a.vict_age IS NOT DISTINCT FROM b.vict_age
  AND abs(a.minute - b.minute) <= 30
  AND b.dr_no < a.dr_no
GROUP BY a.dr_no
