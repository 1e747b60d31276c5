"""Row-level recipes for parsing, cleaning and formatting values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, get, lit, lower, ltrim, upper, year

from beatbook.functions.dates import parse_report_date
from beatbook.functions.geo import haversine
from beatbook.functions.labels import bucketize, flag_not_in
from beatbook.functions.numbers import (
    parse_currency,
    ratio,
    round_to,
    to_integer,
    to_number,
)
from beatbook.functions.text import format_row, split_once, strip_whitespace, zero_pad
from beatbook.operators.rows import explode_tokens
from beatbook.plans.definitions import (
    OPEN_STATUSES,
    read_cases,
    filter_valid_coordinates,
)
from beatbook.plans.victims.age_groups import AGE_EDGES, ENGLISH_LABELS
from beatbook.sources.tables import read_reports, read_table

REPORT_DAYS_SQL = "SELECT dr_no, date_rptd, reported_on FROM reports"


def report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's raw date string and its parsed date."""
    reports = read_reports(spark, data_dir, "dr_no", "date_rptd")
    return reports.withColumn("reported_on", parse_report_date("date_rptd"))


REPORT_YEARS_SQL = "SELECT source_table, dr_no, year FROM reports"


def report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each report's filing year, which may be later than the period its extract covers."""
    reports = read_reports(spark, data_dir, "source_table", "dr_no", "date_rptd")
    return reports.withColumn("year", year(parse_report_date("date_rptd"))).drop(
        "date_rptd"
    )


INCOME_AMOUNTS_SQL = """
SELECT zip_code, estimated_median_income, CASE WHEN isfinite(amount) THEN amount END AS income
FROM zip_income,
  LATERAL (SELECT TRY_CAST(translate(estimated_median_income, '$,', '') AS DOUBLE) AS amount)
"""


def income_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw income string and its parsed amount."""
    income = read_table(
        spark, data_dir, "zip_income", "zip_code", "estimated_median_income"
    )
    return income.withColumn("income", parse_currency("estimated_median_income"))


TYPED_CENSUS_SQL = "SELECT zip_code, population::INT AS population, size FROM census"


def typed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast census rows with a non-null ZIP code to proper types; unparseable values become null."""
    census = read_table(spark, data_dir, "zip_census").dropna(subset="zip_code")
    return census.select(
        zero_pad("zip_code").alias("zip_code"),
        to_integer("total_population").alias("population"),
        to_number("average_household_size").alias("size"),
    )


PADDED_ZIP_CODES_SQL = """
SELECT zip_code, repeat('0', 5 - length(zip_code)) || zip_code AS padded FROM zip_census
"""


def padded_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each census ZIP code and its zero-padded join key."""
    zip_codes = read_table(spark, data_dir, "zip_census", "zip_code")
    return zip_codes.withColumn("padded", zero_pad("zip_code"))


UNIFORM_CASE_SQL = """
SELECT dr_no, upper(area_name) AS area_name, lower(crm_cd_desc) AS crm_cd_desc FROM raw_reports
"""


def uniform_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert area names to uppercase and offense descriptions to lowercase."""
    reports = read_reports(spark, data_dir, "dr_no", "area_name", "crm_cd_desc")
    normalized_columns = {
        "area_name": upper("area_name"),
        "crm_cd_desc": lower("crm_cd_desc"),
    }
    return reports.withColumns(normalized_columns)


TRIMMED_STATUSES_SQL = """
SELECT dr_no, regexp_replace(status_desc, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS status_desc
FROM raw_reports
"""


def trimmed_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim surrounding whitespace that would cause an open status to be classified as closed."""
    reports = read_reports(spark, data_dir, "dr_no", "status_desc")
    return reports.withColumn("status_desc", strip_whitespace("status_desc"))


HOUSES_AND_STREETS_SQL = """
SELECT dr_no, split_part(address, ' ', 1) AS house,
  CASE WHEN contains(address, ' ') THEN ltrim(address[instr(address, ' '):], ' ') END AS street
FROM (
  SELECT dr_no, regexp_replace(address, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS address
  FROM raw_reports WHERE address IS NOT NULL
)
"""


def houses_and_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each address and split it on the first space into house number and street."""
    reports = read_reports(spark, data_dir, "dr_no", "address").dropna(subset="address")
    parts = split_once(strip_whitespace("address"))
    house = get(parts, 0)
    street = ltrim(get(parts, 1))
    return reports.select("dr_no", house.alias("house"), street.alias("street"))


LISTED_CODES_SQL = "SELECT dr_no, unnest(codes) AS code FROM reports"


def listed_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each report's MO codes into one row per code."""
    reports = read_reports(spark, data_dir, "dr_no", "mocodes")
    return explode_tokens(reports, "mocodes", "code").drop("mocodes")


IMPLIED_HOUSEHOLDS_SQL = """
SELECT zip_code,
  round((population / nullif(size, 0))::VARCHAR::DECIMAL(38, 20), 6)::DOUBLE AS households
FROM census
"""


def implied_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each census row's household count as population divided by household size."""
    census = typed_census(spark, data_dir)
    return census.select("zip_code", ratio("population", "size").alias("households"))


WHOLE_HOUSEHOLD_SIZES_SQL = """
SELECT zip_code, round(size) AS half_up, round_even(size, 0) AS half_even FROM census
"""


def whole_household_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round household sizes to whole numbers using both half-up and half-even rounding."""
    rounded_sizes = (
        round_to("size", 0, mode).alias(mode) for mode in ("half_up", "half_even")
    )
    return typed_census(spark, data_dir).select("zip_code", *rounded_sizes)


VICTIM_AGE_BANDS_SQL = """
SELECT dr_no, vict_age,
  CASE WHEN age < 18 THEN 'child' WHEN age < 25 THEN 'young_adult'
    WHEN age < 65 THEN 'adult' WHEN age >= 65 THEN 'senior' END AS age_band
FROM reports
"""


def victim_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each report's victim age into an age band."""
    reports = read_reports(spark, data_dir, "dr_no", "vict_age")
    return reports.withColumn(
        "age_band", bucketize(to_integer("vict_age"), AGE_EDGES, ENGLISH_LABELS)
    )


NOT_OPEN_FLAGS_SQL = """
SELECT dr_no, status_desc, coalesce(status_desc NOT IN ('UNK', 'Invest Cont'), true) AS not_open
FROM raw_reports
"""


def not_open_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reports whose status is null or not open, and which therefore get no follow-up."""
    reports = read_reports(spark, data_dir, "dr_no", "status_desc")
    return reports.withColumn("not_open", flag_not_in("status_desc", OPEN_STATUSES))


DISTANCES_FROM_CENTRE_SQL = """
SELECT dr_no, 12742 * asin(least(1, sqrt(
    sin(radians(mid_lat - lat) / 2) ** 2
    + cos(radians(lat)) * cos(radians(mid_lat)) * sin(radians(mid_lon - lon) / 2) ** 2
  ))) AS distance_km
FROM (
  SELECT *, round(avg(lat) OVER (), 2) AS mid_lat, round(avg(lon) OVER (), 2) AS mid_lon
  FROM reports WHERE valid_point
)
"""


def distances_from_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's distance from the centroid of all reports to help identify outliers."""
    reports = filter_valid_coordinates(
        read_reports(spark, data_dir, "dr_no", "lat", "lon")
    )
    [centroid] = reports.agg(F.round(avg("lat"), 2), F.round(avg("lon"), 2)).collect()
    distance = haversine(
        "lat", "lon", *(lit(degrees).cast("double") for degrees in centroid)
    )
    return reports.select("dr_no", distance.alias("distance_km"))


CASE_LINES_SQL = """
SELECT printf('%s: %s, filed %d', coalesce(dr_no, 'null'), status_desc, year) AS line FROM cases
"""


def case_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each case as a one-line summary."""
    line = format_row("%s: %s, filed %d", "dr_no", "status_desc", "year")
    return read_cases(spark, data_dir, "dr_no").select(line.alias("line"))
