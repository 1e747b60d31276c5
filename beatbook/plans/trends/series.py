"""Report time series. Counts are pre-aggregated, so windows run over time buckets, not raw rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    expr,
    floor,
    lag,
    lit,
    sequence,
    trunc,
    unix_date,
    weekday,
)

from beatbook.functions.dates import minute_of_day
from beatbook.operators.aggregates import conditional_counts, count_by, sums
from beatbook.operators.rows import with_columns_no_pushdown, require_not_null
from beatbook.plans.definitions import (
    flag_weapons,
    with_area,
    with_occurrence_day,
    with_report_day,
)
from beatbook.sources.tables import read_codebook, read_reports
from beatbook.workspace import materialize


def read_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``reports`` per ``area`` and ``month_start``, omitting months with no reports."""
    reports = with_report_day(
        with_area(read_reports(spark, data_dir, "date_rptd", "area_name"))
    )
    month_start = trunc("reported_on", "month").alias("month_start")
    return materialize(count_by(reports, ["area", month_start], "reports"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled monthly series per area with trailing 12-month and prior-year counts.

    All areas share the same date range, from the first to the last month with any report.
    """
    counts = read_monthly_counts(spark, data_dir)
    month_range = sequence(
        F.min("month_start"), F.max("month_start"), expr("INTERVAL 1 MONTH")
    )
    areas = (
        counts.select("area")
        .distinct()
        .withColumn("span", counts.agg(month_range).scalar())
    )
    date_spine = areas.select(
        "area", explode("span").alias("month_start"), lit(0).alias("reports")
    )
    series = (
        counts.unionByName(date_spine)
        .groupBy("area", "month_start")
        .agg(*sums("reports"))
    )
    area_window = Window.partitionBy("area").orderBy("month_start")
    return series.withColumns(
        {
            "trailing_year": F.sum("reports").over(area_window.rowsBetween(-11, 0)),
            "year_before": lag("reports", 12).over(area_window),
        }
    )


def daily_spikes(
    spark: SparkSession,
    data_dir: str,
    history_days: int = 28,
    factor: int = 3,
    least_reports: int = 5,
) -> DataFrame:
    """Return days when an area's occurrence count is at least ``factor`` times its trailing mean.

    The first ``history_days`` days have an incomplete lookback window and are never flagged.
    """
    reports = with_occurrence_day(
        with_area(read_reports(spark, data_dir, "date_occ", "area_name"))
    )
    daily_counts = materialize(count_by(reports, ["area", "occurred_on"], "reports"))
    start_date = daily_counts.agg(F.min("occurred_on")).scalar()
    area_window = Window.partitionBy("area").orderBy(unix_date("occurred_on"))
    trailing_sum = F.sum("reports").over(area_window.rangeBetween(-history_days, -1))
    return daily_counts.withColumn(
        "previous_reports", coalesce(trailing_sum, lit(0))
    ).filter(
        (col("reports") >= least_reports)
        & (col("reports") * history_days >= col("previous_reports") * factor)
        & (datediff("occurred_on", start_date) >= history_days)
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and weapon incidents per area, weekday and hour for shift planning.

    Weekdays run from 1 (Monday) to 7, and ``share`` is the hour's fraction of the area's reports.
    """
    reports = read_reports(
        spark, data_dir, "date_occ", "time_occ", "area_name", "mocodes"
    )
    with_minute = with_columns_no_pushdown(
        with_occurrence_day(with_area(reports)), minute=minute_of_day("time_occ")
    )
    flagged = flag_weapons(
        require_not_null(with_minute, "minute"), read_codebook(spark, data_dir)
    )
    group_keys = [
        "area",
        (weekday("occurred_on") + 1).alias("weekday"),
        floor(col("minute") / 60).cast("int").alias("hour"),
    ]
    hourly_counts = conditional_counts(
        flagged, group_keys, "weapon", total="reports", matched="weapon_reports"
    )
    area_total = F.sum("reports").over(Window.partitionBy("area"))
    return hourly_counts.withColumn("share", col("reports") / area_total)
