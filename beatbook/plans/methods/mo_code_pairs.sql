WITH listed AS (SELECT *, count(*) OVER (PARTITION BY code) AS holders FROM report_codes)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS together,
  a.holders AS reports_a, b.holders AS reports_b,
  count(*) * (SELECT count(DISTINCT dr_no) FROM listed) / (a.holders * b.holders) AS lift
FROM listed a JOIN listed b ON a.dr_no = b.dr_no AND a.code < b.code
GROUP BY a.code, b.code, a.holders, b.holders
