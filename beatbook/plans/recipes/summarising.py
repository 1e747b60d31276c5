"""Recipes for aggregation, deduplication, ranking and sorting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, when

from beatbook.functions.numbers import to_integer
from beatbook.functions.text import normalize_address
from beatbook.operators.aggregates import (
    argmin_row,
    conditional_counts,
    count_and_mean,
    count_by,
    dedup_by_key,
    rate_by,
    sums,
)
from beatbook.operators.ranking import with_row_number, sort_by_measure, top_k_per_group
from beatbook.operators.user_code import apply_scalar_udf, sql_over_views
from beatbook.plans.definitions import read_cases, with_report_day
from beatbook.sources.tables import read_reports, read_table

REPORTS_BY_STATUS_SQL = (
    "SELECT status_desc, count(*) AS reports FROM raw_reports GROUP BY ALL"
)


def reports_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per raw status value, including null."""
    return count_by(
        read_reports(spark, data_dir, "status_desc"), ["status_desc"], "reports"
    )


UNCODED_BY_AREA_SQL = """
SELECT area_name, count(*) AS reports, count(*) FILTER (mocodes IS NULL) AS uncoded
FROM raw_reports GROUP BY ALL
"""


def uncoded_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total reports and reports with null MO codes per area."""
    reports = read_reports(spark, data_dir, "area_name", "mocodes")
    return conditional_counts(
        reports, ["area_name"], isnull("mocodes"), "reports", "uncoded"
    )


CLOSURE_BY_PREMISES_SQL = """
SELECT premis_desc, count(*) AS total, count(*) FILTER (closed) AS matched,
  (matched * 200000000 + total) // (2 * total) / 1e6 AS rate
FROM cases GROUP BY premis_desc
"""


def closure_by_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of closed cases per premises type."""
    return rate_by(
        read_cases(spark, data_dir, "premis_desc"), ["premis_desc"], "closed"
    )


MEAN_VICTIM_AGES_SQL = """
SELECT crm_cd_desc, count(*) AS reports, avg(age) FILTER (age BETWEEN 1 AND 120) AS mean_age
FROM reports GROUP BY ALL
"""


def mean_victim_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report count and the mean of valid victim ages (1-120) per offense."""
    reports = read_reports(spark, data_dir, "crm_cd_desc", "vict_age")
    age = to_integer("vict_age")
    valid_age = when(age.between(1, 120), age)
    return count_and_mean(reports, ["crm_cd_desc"], valid_age, "reports", "mean_age")


DISTINCT_CHANGES_SQL = (
    "SELECT DISTINCT change_id, changed_at, op, dr_no FROM report_feed"
)


def distinct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by ``change_id``. Duplicates are identical, so any one can be kept."""
    feed = read_table(
        spark, data_dir, "report_feed", "change_id", "changed_at", "op", "dr_no"
    )
    return dedup_by_key(feed, ["change_id"])


OLDEST_OPEN_CASES_SQL = """
SELECT precinct, reported_on, dr_no FROM cases WHERE NOT closed
QUALIFY row_number() OVER (PARTITION BY precinct ORDER BY reported_on, dr_no) = 1
"""


def oldest_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest open case in each precinct."""
    open_cases = read_cases(spark, data_dir, "dr_no").filter(~col("closed"))
    case_dates = open_cases.select("precinct", "reported_on", "dr_no")
    return argmin_row(case_dates, ["precinct"], ["reported_on"])


BUSIEST_YEARS_SQL = """
SELECT area_name, year, count(*) AS reports,
  row_number() OVER (PARTITION BY area_name ORDER BY count(*) DESC, year)::INT AS rank
FROM reports WHERE year IS NOT NULL GROUP BY area_name, year
"""


def busiest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank years within each area by descending report count."""
    reports = with_report_day(read_reports(spark, data_dir, "area_name", "date_rptd"))
    yearly_counts = count_by(reports, ["area_name", "year"], "reports")
    return with_row_number(yearly_counts, ["area_name"], [desc("reports"), "year"])


CASELOAD_RANKING_SQL = """
SELECT year, precinct, count(*) AS caseload,
  CAST(row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, precinct) AS INT) AS rank
FROM cases GROUP BY year, precinct
"""


def caseload_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank precincts within each year by descending case count."""
    caseloads = count_by(read_cases(spark, data_dir), ["year", "precinct"], "caseload")
    return with_row_number(caseloads, ["year"], [desc("caseload"), "precinct"])


TOP_ADDRESSES_PER_AREA_SQL = """
SELECT area_name, place AS address, count(*) AS reports,
  row_number() OVER (PARTITION BY area_name ORDER BY count(*) DESC, place)::INT AS rank
FROM reports WHERE place IS NOT NULL GROUP BY area_name, place QUALIFY rank <= 3
"""


def top_addresses_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three addresses in each area by report count."""
    reports = read_reports(spark, data_dir, "area_name", "address")
    normalized = reports.withColumn("address", normalize_address("address")).dropna(
        subset="address"
    )
    counts = count_by(normalized, ["area_name", "address"], "reports")
    return top_k_per_group(counts, ["area_name"], [desc("reports"), "address"], k=3)


PREMISES_BY_FREQUENCY_SQL = (
    "SELECT premis_desc, count(*) AS reports FROM raw_reports GROUP BY ALL"
)


def premises_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per premises type, sorted by descending count."""
    counts = count_by(
        read_reports(spark, data_dir, "premis_desc"), ["premis_desc"], "reports"
    )
    return sort_by_measure(counts, "reports", "premis_desc")


DAILY_CASELOADS_SQL = (
    "SELECT precinct, reported_on, count(*) AS cases FROM cases GROUP BY ALL"
)


def daily_caseloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new cases per precinct and day, sorted by precinct and date."""
    keys = ["precinct", "reported_on"]
    return count_by(read_cases(spark, data_dir), keys, "cases").orderBy(*keys)


OFFENSE_FAMILIES_SQL = """
SELECT nullif(lower(split_part(crm_cd_desc, ',', 1)), '') AS family, count(*) AS reports
FROM raw_reports GROUP BY ALL
"""


def offense_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per offense family (the text before the first comma) using a Python UDF."""

    def extract_family(offense: str | None) -> str | None:
        return (offense or "").partition(",")[0].lower() or None

    offense_counts = count_by(
        read_reports(spark, data_dir, "crm_cd_desc"), ["crm_cd_desc"], "reports"
    )
    with_family = apply_scalar_udf(
        offense_counts, "crm_cd_desc", extract_family, "string", "family"
    )
    return with_family.groupBy("family").agg(*sums("reports"))


YEARLY_OUTCOMES_SQL = """
SELECT year, status_desc, count(*) AS cases FROM cases WHERE closed GROUP BY ALL
"""


def yearly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count closed cases per year and status using Spark SQL."""
    query = "SELECT year, status_desc, count(*) AS cases FROM closed_cases GROUP BY ALL"
    closed_cases = read_cases(spark, data_dir).filter("closed")
    return sql_over_views(spark, query, closed_cases=closed_cases)
