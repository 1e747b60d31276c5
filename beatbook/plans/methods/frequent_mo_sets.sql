WITH RECURSIVE total AS (SELECT count(DISTINCT dr_no) AS n FROM report_codes),
held AS (
  SELECT dr_no, code AS codes, code AS last_code, 1 AS set_size FROM report_codes
  UNION ALL
  SELECT dr_no, codes || ' ' || code, code, set_size + 1
  FROM held JOIN report_codes USING (dr_no), total
  WHERE code > last_code
  QUALIFY count(*) OVER (PARTITION BY codes, code) >= greatest(5, n / 1000)
)
SELECT codes, set_size, count(*) AS reports, count(*) / any_value(n) AS support
FROM held, total
WHERE set_size >= 2
GROUP BY codes, set_size
