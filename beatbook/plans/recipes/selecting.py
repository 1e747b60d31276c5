"""Recipes for projections, unions and filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, regexp_replace

from beatbook.functions.dates import parse_report_date
from beatbook.operators.rows import (
    with_columns_no_pushdown,
    filter_any_keyword,
    filter_contains,
    require_nonzero,
    require_not_empty,
    require_not_null,
    require_positive,
    union_by_name,
)
from beatbook.plans.changes.merging import is_insert
from beatbook.plans.definitions import CASE_COLUMNS, filter_located
from beatbook.plans.income.per_person import (
    parse_household_incomes,
    parse_household_sizes,
)
from beatbook.plans.victims.age_groups import ASSAULT
from beatbook.sources.schemas import (
    EXTRACTS,
    LATE_EXTRACT,
    REPORT_COLUMNS,
    REPORT_HEADERS,
)
from beatbook.sources.tables import read_reports, read_table

RECENT_STATUSES_SQL = "SELECT dr_no, status_desc FROM crime_2020_2025"


def recent_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the report number and status columns from the later extract."""
    return read_table(spark, data_dir, LATE_EXTRACT, "dr_no", "status_desc")


UNDER_SOURCE_HEADERS_SQL = """
SELECT date_rptd AS "Date Rptd", area_name AS "AREA NAME", status_desc AS "Status Desc"
FROM raw_reports
"""


def under_source_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the case columns, aliased to their source file headers."""
    reports = read_reports(spark, data_dir)
    return reports.select(
        *(col(name).alias(REPORT_HEADERS[name]) for name in CASE_COLUMNS)
    )


EVER_FILED_SQL = """
SELECT * EXCLUDE (source_table) FROM raw_reports
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, changed_at, sent_at, op) FROM report_feed WHERE op = 'insert'
"""


def ever_filed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the extracts and the change feed's inserts by column name, without deduplicating."""
    inserts = read_table(spark, data_dir, "report_feed").filter(is_insert())
    return union_by_name(read_reports(spark, data_dir), inserts.select(*REPORT_COLUMNS))


PLACE_NAMES_SQL = """
SELECT area_name, address FROM raw_reports UNION ALL SELECT division, address FROM police_stations
"""


def place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union report and station locations by column position, since their column names differ."""
    early_reports, late_reports = (
        read_table(spark, data_dir, name, "area_name", "address") for name in EXTRACTS
    )
    stations = read_table(spark, data_dir, "police_stations", "division", "address")
    return early_reports.union(late_reports).union(stations)


REPORTING_DELAYS_SQL = """
SELECT dr_no, reported_on, occurred_on, (reported_on - occurred_on)::INT AS delay_days FROM reports
"""


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's delay in days from occurrence date to report date."""
    reported_on = parse_report_date("date_rptd")
    occurred_on = parse_report_date("date_occ")
    reports = read_reports(spark, data_dir, "dr_no", "date_rptd", "date_occ")
    delay = datediff(reported_on, occurred_on)
    with_delay = with_columns_no_pushdown(
        reports, reported_on=reported_on, occurred_on=occurred_on, delay_days=delay
    )
    return with_delay.drop("date_rptd", "date_occ")


DESCRIBED_VICTIMS_SQL = """
SELECT dr_no, vict_age, vict_sex FROM raw_reports
WHERE vict_age IS NOT NULL AND vict_sex IS NOT NULL
"""


def described_victims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports where victim age and sex are both non-null."""
    reports = read_reports(spark, data_dir, "dr_no", "vict_age", "vict_sex")
    return require_not_null(reports, "vict_age", "vict_sex")


FILLED_CASE_FIELDS_SQL = """
SELECT dr_no, date_rptd, area_name, status_desc FROM raw_reports
WHERE date_rptd <> '' AND area_name <> '' AND status_desc <> ''
"""


def filled_case_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose date, area and status are neither null nor empty."""
    return require_not_empty(
        read_reports(spark, data_dir, "dr_no", *CASE_COLUMNS), *CASE_COLUMNS
    )


AGGRAVATED_ASSAULTS_SQL = "SELECT dr_no, crm_cd_desc FROM reports WHERE assault"


def aggravated_assaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the reports whose offense names an aggravated assault, in capitals."""
    reports = read_reports(spark, data_dir, "dr_no", "crm_cd_desc")
    return filter_contains(reports, "crm_cd_desc", ASSAULT)


VEHICLE_OFFENSES_SQL = """
SELECT dr_no, crm_cd_desc FROM raw_reports
WHERE regexp_matches(lower(crm_cd_desc), '(^|[^a-z])cars?([^a-z]|$)|cycle|scooter|boat|vehicle')
"""


def vehicle_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose offense contains a vehicle keyword (case-insensitive).

    Keywords match as substrings, so "cycle" matches "motorcycle". To stop "car" from matching
    "card", both that keyword and the words in the description are padded with spaces.
    """
    reports = read_reports(spark, data_dir, "dr_no", "crm_cd_desc")
    padded = reports.withColumn(
        "words", regexp_replace("crm_cd_desc", "[^A-Za-z]+|^|$", " ")
    )
    keywords = [" car ", " cars ", "cycle", "scooter", "boat", "vehicle"]
    return filter_any_keyword(padded, "words", keywords).drop("words")


USABLE_HOUSEHOLD_SIZES_SQL = "SELECT zip_code, size FROM census WHERE size > 0"


def usable_household_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return census rows with a positive household size."""
    return require_positive(
        parse_household_sizes(read_table(spark, data_dir, "zip_census")), "size"
    )


STATED_INCOMES_SQL = "SELECT zip_code, income FROM incomes WHERE income <> 0"


def stated_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a nonzero income, including negative values."""
    return require_nonzero(
        parse_household_incomes(read_table(spark, data_dir, "zip_income")), "income"
    )


LOCATED_REPORTS_SQL = "SELECT dr_no, lat, lon FROM reports WHERE located"


def located_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports that have both a latitude and a longitude."""
    return filter_located(read_reports(spark, data_dir, "dr_no", "lat", "lon"))
