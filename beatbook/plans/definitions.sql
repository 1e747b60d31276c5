-- The terms of definitions.py in DuckDB SQL. These tables stand before every job's statement.
WITH raw_reports AS NOT MATERIALIZED (
  SELECT 'crime_2010_2019' AS source_table, * FROM crime_2010_2019
  UNION ALL BY NAME
  SELECT 'crime_2020_2025' AS source_table, * FROM crime_2020_2025
),
delivered_fields AS NOT MATERIALIZED (
  SELECT file_name, list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
  ) AS f
  FROM crime_csv_lines
  WHERE line_no <> 1 AND regexp_matches(line_text, '[^[:space:]]')
),
raw_deliveries AS NOT MATERIALIZED (
  SELECT file_name, f[1] AS dr_no, f[2] AS date_rptd, f[3] AS date_occ, f[4] AS time_occ,
    f[5] AS area_name, f[6] AS crm_cd_desc, f[7] AS mocodes, f[8] AS vict_age, f[9] AS vict_sex,
    f[10] AS premis_desc, f[11] AS status_desc, f[12] AS address, f[13] AS lat, f[14] AS lon,
    len(f) = 14 AS well_formed
  FROM delivered_fields
),
codebook AS (
  SELECT line[:instr(line, ' ') - 1] AS code, line[instr(line, ' ') + 1:] AS description
  FROM (
    SELECT regexp_replace(line_text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS line
    FROM mo_code_lines
  )
  WHERE contains(line, ' ')
),
weapon_codes AS (
  SELECT code, description FROM codebook WHERE regexp_matches(lower(description), 'gun|weapon')
),

-- Extracts, deliveries and changes all hold reports, and are parsed together.
parsed AS NOT MATERIALIZED (
  SELECT * EXCLUDE (lat, lon), lat AS lat_text, lon AS lon_text,
    CASE WHEN regexp_full_match(date_rptd, '(?i)\d\d?/\d\d?/\d{4} \d\d?:[0-5]\d:[0-5]\d [AP]M')
      THEN try_strptime(replace(date_rptd, '/0000', '/'), '%m/%d/%Y %I:%M:%S %p')::DATE
    END AS reported_on,
    CASE WHEN regexp_full_match(date_occ, '(?i)\d\d?/\d\d?/\d{4} \d\d?:[0-5]\d:[0-5]\d [AP]M')
      THEN try_strptime(replace(date_occ, '/0000', '/'), '%m/%d/%Y %I:%M:%S %p')::DATE
    END AS occurred_on,
    CASE WHEN regexp_full_match(time_occ, '\d{1,4}') THEN TRY_CAST(time_occ AS INT) END AS clock,
    CASE WHEN regexp_full_match(vict_age, '[[:space:]]*[+-]?\d+[[:space:]]*')
      THEN TRY_CAST(vict_age AS INT) END AS age,
    CASE WHEN isfinite(TRY_CAST(lat AS DOUBLE)) AND NOT contains(lat, '_')
      THEN TRY_CAST(lat AS DOUBLE) END AS lat,
    CASE WHEN isfinite(TRY_CAST(lon AS DOUBLE)) AND NOT contains(lon, '_')
      THEN TRY_CAST(lon AS DOUBLE) END AS lon,
    list_filter(string_split(coalesce(mocodes, ''), ' '), lambda code: code <> '') AS codes
  FROM (
    SELECT * FROM raw_reports
    UNION ALL BY NAME SELECT * FROM raw_deliveries
    UNION ALL BY NAME SELECT DISTINCT * FROM report_feed
  )
),
typed AS NOT MATERIALIZED (
  SELECT *,
    year(reported_on)::INT AS year,
    CASE WHEN clock < 2400 AND clock % 100 < 60 THEN clock // 100 * 60 + clock % 100 END AS minute,
    nullif(upper(area_name), '') AS area,
    nullif(upper(trim(regexp_replace(address, '[[:space:]]+', ' ', 'g'), ' ')), '') AS place,
    coalesce(status_desc NOT IN ('', 'UNK', 'Invest Cont'), false) AS closed,
    coalesce(reported_on IS NOT NULL AND area_name <> '' AND status_desc <> '', false) AS is_case,
    coalesce(lat <> 0 AND lon <> 0, false) AS located,
    coalesce(lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180, false) AS valid_point,
    coalesce(list_has_any(codes, (SELECT list(code) FROM weapon_codes)), false) AS weapon,
    contains(crm_cd_desc, 'AGGRAVATED ASSAULT') AS assault,
    CASE WHEN age < 18 THEN 'Παιδιά' WHEN age < 25 THEN 'Νεαροί ενήλικοι'
      WHEN age < 65 THEN 'Ενήλικοι' WHEN age >= 65 THEN 'Ηλικιωμένοι' END AS age_group
  FROM parsed
),
reports AS NOT MATERIALIZED (SELECT * FROM typed WHERE source_table IS NOT NULL),
deliveries AS NOT MATERIALIZED (SELECT * FROM typed WHERE file_name IS NOT NULL),
changes AS NOT MATERIALIZED (SELECT * FROM typed WHERE change_id IS NOT NULL),
cases AS NOT MATERIALIZED (SELECT *, area_name AS precinct FROM reports WHERE is_case),
last_changes AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY changed_at DESC, change_id DESC) = 1
),
current_day AS (
  SELECT max(reported_on) AS today
  FROM (
    SELECT reported_on
    FROM (
      SELECT reported_on, count(*) OVER (ORDER BY reported_on RANGE INTERVAL 27 DAYS PRECEDING) AS n
      FROM (SELECT DISTINCT reported_on FROM reports WHERE reported_on IS NOT NULL)
    )
    QUALIFY 2 * n >= median(n) OVER ()
  )
),
report_codes AS (
  SELECT DISTINCT dr_no, unnest(codes) AS code FROM reports WHERE dr_no IS NOT NULL
),
closure_ranking AS (
  SELECT year, precinct, count(*) AS cases, count(*) FILTER (closed) AS closed_cases,
    (closed_cases * 200000000 + count(*)) // (2 * count(*)) / 1e6 AS closed_case_rate,
    row_number() OVER (PARTITION BY year ORDER BY closed_case_rate DESC, precinct)::INT AS rank
  FROM cases
  GROUP BY year, precinct
),

stations AS (
  SELECT station_id, upper(division) AS division,
    CASE WHEN isfinite(TRY_CAST(y AS DOUBLE)) THEN TRY_CAST(y AS DOUBLE) END AS site_lat,
    CASE WHEN isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END AS site_lon
  FROM police_stations
),
sites AS (
  SELECT DISTINCT site_lat, site_lon FROM stations
  WHERE site_lat <> 0 AND site_lon <> 0 AND abs(site_lat) <= 90 AND abs(site_lon) <= 180
),
station_distances AS NOT MATERIALIZED (
  SELECT *, CASE WHEN site_lat + site_lon IS NOT NULL THEN 12742 * asin(least(1, sqrt(abs(
    sin(radians(site_lat - lat) / 2) ** 2
    + cos(radians(lat)) * cos(radians(site_lat)) * sin(radians(site_lon - lon) / 2) ** 2
  )))) END AS distance_km
  FROM (SELECT DISTINCT lat, lon FROM typed WHERE located), stations
),
-- For every located point: each division's closest station, and all sites from the closest on.
division_stations AS (
  SELECT lat, lon, division AS area, division, station_id, distance_km FROM station_distances
  QUALIFY row_number() OVER (PARTITION BY lat, lon, division ORDER BY distance_km, station_id) = 1
),
site_choices AS (
  SELECT *,
    row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, site_lat, site_lon) AS choice
  FROM (
    SELECT DISTINCT lat, lon, site_lat, site_lon, distance_km
    FROM station_distances JOIN sites USING (site_lat, site_lon)
  )
),

census AS (
  SELECT lpad(zip_code, greatest(length(zip_code), 5)::INT, '0') AS zip_code,
    CASE WHEN isfinite(TRY_CAST(average_household_size AS DOUBLE))
      THEN TRY_CAST(average_household_size AS DOUBLE) END AS size,
    CASE WHEN regexp_full_match(total_population, '[[:space:]]*[+-]?\d+[[:space:]]*')
      THEN TRY_CAST(total_population AS INT)::BIGINT END AS population
  FROM zip_census WHERE zip_code IS NOT NULL
),
incomes AS (
  SELECT lpad(zip_code, greatest(length(zip_code), 5)::INT, '0') AS zip_code,
    CASE WHEN isfinite(amount) THEN amount END AS income
  FROM (
    SELECT zip_code, TRY_CAST(translate(estimated_median_income, '$,', '') AS DOUBLE) AS amount
    FROM zip_income WHERE zip_code IS NOT NULL
  )
),
personal_incomes AS (
  SELECT zip_code, round((income / size)::VARCHAR::DECIMAL(38, 20), 6)::VARCHAR::DOUBLE AS income
  FROM census JOIN incomes USING (zip_code)
  WHERE size > 0 AND incomes.income > 0
),
populations AS (
  SELECT zip_code, max(population) AS population FROM census WHERE population > 0 GROUP BY zip_code
),
centres AS (
  SELECT DISTINCT lpad(zip_code, greatest(length(zip_code), 5)::INT, '0') AS zip_code,
    TRY_CAST(lat AS DOUBLE) AS site_lat, TRY_CAST(lon AS DOUBLE) AS site_lon
  FROM zip_points
  WHERE zip_code IS NOT NULL
    AND site_lat <> 0 AND site_lon <> 0 AND abs(site_lat) <= 90 AND abs(site_lon) <= 180
),
postal_points AS (
  SELECT lat, lon, first(zip_code ORDER BY distance_km, zip_code) AS zip_code
  FROM (
    SELECT *, 12742 * asin(least(1, sqrt(
      sin(radians(site_lat - lat) / 2) ** 2
      + cos(radians(lat)) * cos(radians(site_lat)) * sin(radians(site_lon - lon) / 2) ** 2
    ))) AS distance_km
    FROM (SELECT DISTINCT lat, lon FROM reports WHERE valid_point), centres
  )
  WHERE distance_km <= 10
  GROUP BY lat, lon
)
