WITH shares AS (
  SELECT coalesce(crm_cd_desc, '') AS offense,
    count(*) FILTER (source_table = 'crime_2010_2019') AS early_reports,
    count(*) FILTER (source_table = 'crime_2020_2025') AS late_reports,
    early_reports / nullif(sum(early_reports) OVER (), 0) AS early_share,
    late_reports / nullif(sum(late_reports) OVER (), 0) AS late_share
  FROM raw_reports
  GROUP BY offense
)
SELECT *, late_share / nullif(early_share, 0) AS share_ratio FROM shares
