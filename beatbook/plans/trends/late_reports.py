"""Adjust recent report counts for reporting lag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, datediff, lit, trunc

from beatbook.operators.aggregates import count_by, sums
from beatbook.plans.definitions import resolve_as_of_date
from beatbook.plans.trends.offenses import read_delays
from beatbook.workspace import materialize


def expected_late_reports(
    spark: SparkSession,
    data_dir: str,
    horizon_days: int = 365,
    as_of: str | None = None,
) -> DataFrame:
    """Estimate the number of reports not yet filed per offense and recent month.

    Offenses with a long reporting lag always appear to be declining. Mature occurrences (at least
    ``horizon_days`` old) provide the cumulative delay distribution, and each more recent day's
    count is scaled up using the fraction expected to be reported by its age. Reports with a delay
    beyond the horizon are excluded throughout, as are those filed after ``as_of``, which defaults
    to the latest report date that is not an outlier.
    """
    delays = read_delays(spark, data_dir).filter(col("days") <= horizon_days)
    counts = materialize(
        count_by(delays, ["offense", "occurred_on", "days"], "reports")
    )
    reported_on = date_add("occurred_on", "days")
    as_of_date = lit(resolve_as_of_date(counts.select(reported_on), as_of))
    counts = counts.filter(reported_on <= as_of_date)
    age_days = datediff(as_of_date, "occurred_on")
    mature = counts.filter(age_days >= horizon_days).groupBy("offense", "days")
    recent = counts.filter(age_days < horizon_days).groupBy(
        "offense", "occurred_on", age_days.alias("days")
    )

    # Mature delays and recent ages share the days column, so a running sum replaces a lookup join.
    timeline = mature.agg(F.sum("reports").alias("settled")).unionByName(
        recent.agg(*sums("reports")), allowMissingColumns=True
    )
    offense_window = Window.partitionBy("offense")
    cumulative_count = F.sum("settled").over(offense_window.orderBy("days"))
    scale_factor = coalesce(
        F.sum("settled").over(offense_window) / cumulative_count, lit(1.0)
    )
    return (
        timeline.withColumn("still_expected", col("reports") * (scale_factor - 1))
        .dropna(subset="occurred_on")
        .groupBy("offense", trunc("occurred_on", "month").alias("month_start"))
        .agg(*sums("reports", "still_expected"))
    )
