"""Shared business definitions: case, area, located report, weapon report and station site.

Each is defined once here so that all jobs count the same rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    median,
    unix_date,
    upper,
    year,
)

from beatbook.functions.dates import parse_report_date
from beatbook.functions.geo import is_valid_point
from beatbook.functions.labels import flag_not_in
from beatbook.functions.numbers import to_number
from beatbook.operators.aggregates import count_by
from beatbook.operators.codes import flag_any_code, semi_join_codes
from beatbook.operators.nearest import nearest_in_group
from beatbook.operators.rows import (
    with_columns_no_pushdown,
    filter_any_keyword,
    require_nonzero,
    require_not_empty,
    require_not_null,
)
from beatbook.sources.tables import read_reports, read_table

# The statuses of a case that is still open. Any other status means closed.
OPEN_STATUSES = ("UNK", "Invest Cont")
# A code indicates a weapon if its description contains one of these keywords.
WEAPON_KEYWORDS = ("gun", "weapon")

CASE_COLUMNS = ("date_rptd", "area_name", "status_desc")


def is_closed(open_statuses: Sequence[str] = OPEN_STATUSES) -> Column:
    """Return whether ``status_desc`` is non-empty and not exactly an open status. Never null."""
    return flag_not_in(coalesce("status_desc", lit("")), ["", *open_statuses])


def with_report_day(reports: DataFrame) -> DataFrame:
    """Parse ``date_rptd`` into ``reported_on`` and ``year``, dropping unparseable rows."""
    parsed = with_columns_no_pushdown(
        reports, reported_on=parse_report_date("date_rptd")
    )
    return require_not_null(parsed, "reported_on").withColumn(
        "year", year("reported_on")
    )


def with_occurrence_day(reports: DataFrame) -> DataFrame:
    """Parse ``date_occ`` into ``occurred_on``, dropping unparseable rows."""
    parsed = with_columns_no_pushdown(
        reports, occurred_on=parse_report_date("date_occ")
    )
    return require_not_null(parsed, "occurred_on")


def resolve_as_of_date(
    report_dates: DataFrame, as_of: str | None = None
) -> date | None:
    """Return the ISO date ``as_of`` if given, otherwise the latest non-outlier report date.

    A date is an outlier if its trailing 28-day window has fewer than half the median number of
    days with reports. This keeps a mistyped year, however frequent, from becoming the as-of date.
    """
    if as_of:
        return date.fromisoformat(as_of)
    # Four-digit years bound the number of distinct dates in this single-partition window.
    trailing_window = (
        Window.partitionBy(lit(0)).orderBy(unix_date("day")).rangeBetween(-27, 0)
    )
    active_day_counts = (
        report_dates.toDF("day")
        .distinct()
        .withColumn("active", count("*").over(trailing_window))
    )
    with_median = active_day_counts.withColumn(
        "usual", median("active").over(Window.partitionBy(lit(0)))
    )
    return with_median.filter("2 * active >= usual").agg(F.max("day")).first()[0]


def with_area(reports: DataFrame) -> DataFrame:
    """Add ``area``, the uppercased but untrimmed ``area_name``, dropping rows without one."""
    return require_not_empty(reports, "area_name").withColumn(
        "area", upper("area_name")
    )


def to_cases(
    reports: DataFrame, open_statuses: Sequence[str] = OPEN_STATUSES
) -> DataFrame:
    """Keep rows with a parseable report date, an area and a status.

    Adds ``reported_on``, ``year``, ``precinct`` (the raw area name) and ``closed``.
    """
    cases = with_report_day(require_not_empty(reports, "area_name", "status_desc"))
    return cases.withColumns(
        {"precinct": col("area_name"), "closed": is_closed(open_statuses)}
    )


def read_cases(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read the cases from all extracts, including the report columns in ``extra_cols``."""
    return to_cases(read_reports(spark, data_dir, *CASE_COLUMNS, *extra_cols))


def with_coordinates(df: DataFrame) -> DataFrame:
    """Parse ``lat`` and ``lon`` as numbers; non-numeric values become null."""
    return with_columns_no_pushdown(df, lat=to_number("lat"), lon=to_number("lon"))


def filter_located(reports: DataFrame) -> DataFrame:
    """Parse ``lat`` and ``lon`` and keep rows where both are non-null and nonzero."""
    return require_nonzero(with_coordinates(reports), "lat", "lon")


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep located rows with latitude in [-90, 90] and longitude in [-180, 180]."""
    return with_coordinates(df).filter(is_valid_point("lat", "lon"))


def count_by_point(reports: DataFrame, *keys: str) -> DataFrame:
    """Count ``reports`` per valid point and any additional grouping keys.

    Many reports share an address, so this lets geometry be computed per point instead of per row.
    Aggregation happens before parsing, so a point formatted in two ways produces two rows.
    """
    return filter_valid_coordinates(count_by(reports, ["lat", "lon", *keys], "reports"))


def filter_weapon_codes(
    codebook: DataFrame, keywords: Sequence[str] = WEAPON_KEYWORDS
) -> DataFrame:
    """Keep codebook entries whose description contains a keyword (case-insensitive substring)."""
    return filter_any_keyword(codebook, "description", keywords)


def flag_weapons(reports: DataFrame, codebook: DataFrame) -> DataFrame:
    """Add a ``weapon`` flag indicating whether ``mocodes`` contains a weapon code."""
    return flag_any_code(reports, "mocodes", filter_weapon_codes(codebook), "weapon")


def filter_weapon_reports(
    reports: DataFrame, codebook: DataFrame, keywords: Sequence[str] = WEAPON_KEYWORDS
) -> DataFrame:
    """Keep rows with a weapon code in ``mocodes``. Multiple matches do not duplicate a row."""
    return semi_join_codes(reports, "mocodes", filter_weapon_codes(codebook, keywords))


def read_stations(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read stations with uppercased ``division``, ``site_lat``, ``site_lon`` and ``extra_cols``."""
    stations = read_table(
        spark, data_dir, "police_stations", "division", "x", "y", *extra_cols
    )
    return stations.select(
        upper("division").alias("division"),
        to_number("y").alias("site_lat"),
        to_number("x").alias("site_lon"),
        *extra_cols,
    )


def get_station_sites(stations: DataFrame) -> DataFrame:
    """Return the distinct valid station coordinates."""
    sites = stations.select("site_lat", "site_lon")
    return sites.filter(is_valid_point("site_lat", "site_lon")).distinct()


def with_division_station(located_reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``division``, the nearest station in that division and ``distance_km``.

    The division is the uppercased, untrimmed area name. Reports with no station in their division
    are dropped. If ``station_id`` is present, ties are broken by ascending id, nulls last.
    """
    if "station_id" in stations.columns:
        id_is_null = isnull("station_id").alias("_unnamed")
        stations = stations.select(
            "division", id_is_null, "station_id", "site_lat", "site_lon"
        )
    reports = located_reports.withColumn("division", upper("area_name"))
    return nearest_in_group(reports, stations, "division").drop("_unnamed")
