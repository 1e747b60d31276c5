"""Offense frequency rankings and reporting delays."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, upper, when

from beatbook.operators.aggregates import count_by
from beatbook.operators.ranking import top_k_per_group
from beatbook.operators.rows import require_not_empty
from beatbook.plans.definitions import with_area, with_occurrence_day, with_report_day
from beatbook.sources.tables import read_reports
from beatbook.workspace import materialize


def _read_offenses(spark: SparkSession, data_dir: str, extra_column: str) -> DataFrame:
    reports = read_reports(spark, data_dir, "date_rptd", "crm_cd_desc", extra_column)
    dated_reports = with_report_day(require_not_empty(reports, "crm_cd_desc"))
    return dated_reports.withColumn("offense", upper("crm_cd_desc"))


def read_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reports with ``offense`` and reporting delay in ``days``, dropping negative delays."""
    reports = with_occurrence_day(_read_offenses(spark, data_dir, "date_occ"))
    return reports.withColumn("days", datediff("reported_on", "occurred_on")).filter(
        "days >= 0"
    )


def top_offenses_per_area(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` offenses per area and year, with their share of the group's reports."""
    group_keys = ["area", "year"]
    reports = with_area(_read_offenses(spark, data_dir, "area_name"))
    counts = materialize(count_by(reports, [*group_keys, "offense"], "reports"))
    totals = counts.groupBy(*group_keys).agg(F.sum("reports").alias("total"))
    top_k = top_k_per_group(counts, group_keys, [desc("reports"), "offense"], k)
    share = (col("reports") / col("total")).alias("share")
    return top_k.join(totals, group_keys).select(
        *group_keys, "rank", "offense", "reports", share
    )


def reporting_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of the delay in days between occurrence and report, per offense.

    Delays are whole days, so a histogram gives exact percentiles without sorting the reports.
    Reports dated before their occurrence are excluded.
    """
    delays = read_delays(spark, data_dir)
    offense_window = Window.partitionBy("offense")
    histogram = count_by(delays, ["offense", "days"], "reports").withColumns(
        {
            "so_far": F.sum("reports").over(offense_window.orderBy("days")),
            "total": F.sum("reports").over(offense_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, col("days")))

    return histogram.groupBy("offense").agg(
        F.sum("reports").alias("reports"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        percentile(99).alias("p99_days"),
        F.max("days").alias("max_days"),
    )
