"""Repeat incidents at the same address."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    datediff,
    get,
    isnull,
    lag,
    posexplode,
    sort_array,
    when,
)

from beatbook.functions.text import normalize_address
from beatbook.operators.aggregates import count_by, sum_if
from beatbook.operators.rows import with_columns_no_pushdown, require_not_null
from beatbook.plans.definitions import with_occurrence_day
from beatbook.sources.tables import read_reports


def repeat_address_episodes(
    spark: SparkSession,
    data_dir: str,
    longest_gap_days: int = 30,
    least_reports: int = 3,
) -> DataFrame:
    """Sessionize each address's reports into episodes of repeat incidents.

    A gap over ``longest_gap_days`` starts a new episode. The window runs over daily aggregates
    rather than individual reports. To count distinct report numbers per episode, ``last_seen``
    holds a number's previous date at the address: it counts only if that date is null or precedes
    the episode.
    """
    reports = read_reports(spark, data_dir, "dr_no", "address", "date_occ")
    normalized = with_columns_no_pushdown(
        with_occurrence_day(reports), address=normalize_address("address")
    )
    occurrences = (
        require_not_null(normalized, "address", "dr_no")
        .groupBy("address", "dr_no")
        .agg(sort_array(collect_set("occurred_on")).alias("days"))
        .select("address", "days", posexplode("days").alias("place", "day"))
        .withColumn("last_seen", get("days", col("place") - 1))
    )
    address_window = Window.partitionBy("address").orderBy("day", "last_seen")
    gap = col("gap")
    is_episode_start = gap.isNull() | (gap > longest_gap_days)
    daily_counts = (
        count_by(occurrences, ["address", "day", "last_seen"], "numbers")
        .withColumn("gap", datediff("day", lag("day").over(address_window)))
        .withColumn(
            "first_day", F.max(when(is_episode_start, col("day"))).over(address_window)
        )
    )
    is_new = isnull("last_seen") | (col("last_seen") < col("first_day"))
    episodes = daily_counts.groupBy("address", "first_day").agg(
        F.max("day").alias("last_day"),
        sum_if(is_new, "numbers").alias("reports"),
        count_if(gap.isNull() | (gap > 0)).alias("active_days"),
    )
    return episodes.filter(col("reports") >= least_reports)
