WITH listed AS (
  SELECT *, count(*) OVER (PARTITION BY dr_no) AS size,
    dr_no IN (SELECT dr_no FROM reports WHERE closed AND dr_no IS NOT NULL) AS solved
  FROM report_codes
)
SELECT a.dr_no, b.dr_no AS solved_dr_no, count(*)::INT AS shared_codes,
  count(*) / (a.size + b.size - count(*)) AS similarity
FROM listed a JOIN listed b USING (code)
WHERE NOT a.solved AND a.size >= 4 AND b.solved AND b.size >= 3
GROUP BY a.dr_no, b.dr_no, a.size, b.size
HAVING similarity >= 0.75
QUALIFY row_number() OVER (PARTITION BY a.dr_no ORDER BY similarity DESC, b.dr_no) = 1
