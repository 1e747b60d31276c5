WITH used AS (
  SELECT code, count(*) AS reports, min(reported_on) AS first_reported,
    max(reported_on) AS last_reported
  FROM (SELECT reported_on, unnest(list_distinct(codes)) AS code FROM reports)
  GROUP BY code
),
defined AS (SELECT code, count(DISTINCT description) AS descriptions FROM codebook GROUP BY code)
SELECT code, coalesce(descriptions, 0) AS descriptions, coalesce(used.reports, 0) AS reports,
  first_reported, last_reported
FROM defined FULL JOIN used USING (code)
