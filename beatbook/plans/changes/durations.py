"""Time to closure for cases filed through the change feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    isnotnull,
    lit,
    min_by,
    product,
    struct,
    to_date,
    when,
)

from beatbook.operators.aggregates import conditional_counts, sums
from beatbook.operators.joins import lookup_join
from beatbook.plans.changes.merging import CHANGE_ORDER, is_delete, is_insert
from beatbook.plans.definitions import is_closed, with_area
from beatbook.sources.tables import read_table
from beatbook.workspace import materialize

DURATION_SCHEMA = (
    "dr_no string, precinct string, filed_at timestamp_ntz, closed_at timestamp_ntz, "
    "seconds_to_close bigint"
)


def extract_milestones(feed: DataFrame) -> DataFrame:
    """Return the changes that file a case (``files``) or set a closed status (``closes``)."""
    flags = is_insert().alias("files"), (~is_delete() & is_closed()).alias("closes")
    return feed.select("dr_no", *CHANGE_ORDER, "area_name", *flags).filter(
        "files OR closes"
    )


def case_durations(milestones: DataFrame) -> DataFrame:
    """Return the first filing per ``dr_no`` and the first closure at or after it, if any."""
    filings = materialize(
        milestones.filter("files")
        .groupBy("dr_no")
        .agg(
            min_by("area_name", struct(*CHANGE_ORDER)).alias("precinct"),
            F.min("changed_at").alias("filed_at"),
        )
    )
    closures = (
        lookup_join(milestones.filter("closes"), filings, ["dr_no"], stored=True)
        .filter(col("changed_at") >= col("filed_at"))
        .groupBy("dr_no")
        .agg(F.min("changed_at").alias("closed_at"))
    )
    seconds = (col("closed_at") - col("filed_at")).cast("long")
    return filings.join(closures, "dr_no", "left").withColumn(
        "seconds_to_close", seconds
    )


def closure_speed_by_area(
    spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = (7, 30, 90)
) -> DataFrame:
    """Estimate the share of newly filed cases closed within each horizon (in days), per area.

    Averaging only closed cases is optimistic, while counting recent open cases as failures is
    pessimistic. The Kaplan-Meier estimator instead right-censors open cases at the last feed date.
    """
    feed = read_table(spark, data_dir, "report_feed")
    [(last_feed_date,)] = feed.agg(F.max(to_date("changed_at"))).collect()
    durations = case_durations(extract_milestones(feed))
    cases = with_area(durations.withColumnRenamed("precinct", "area_name"))
    observation_end = coalesce(to_date("closed_at"), lit(last_feed_date))
    days = datediff(observation_end, to_date("filed_at")).alias("days")
    event_counts = conditional_counts(
        cases, ["area", days], isnotnull("closed_at"), "cases", "closed"
    )
    at_risk = F.sum("cases").over(Window.partitionBy("area").orderBy(desc("days")))
    survival_table = event_counts.withColumn("stays_open", 1 - col("closed") / at_risk)

    def estimate_closure_probability(horizon: int) -> Column:
        survival_factor = when(col("days") <= horizon, col("stays_open")).otherwise(1.0)
        return (1 - product(survival_factor)).alias(f"within_{horizon}_days")

    return survival_table.groupBy("area").agg(
        *sums("cases", "closed"), *map(estimate_closure_probability, horizons)
    )
