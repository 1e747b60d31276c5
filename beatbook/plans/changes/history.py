"""Report status history as validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, to_date, when

from beatbook.operators.runs import collapse_runs
from beatbook.plans.changes.merging import CHANGE_ORDER, is_delete
from beatbook.plans.definitions import OPEN_STATUSES, is_closed
from beatbook.sources.tables import read_table


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each report's open, closed, unknown and deleted intervals from the change feed.

    Intervals span ``[valid_from, valid_to)``, with a null ``valid_to`` for the current state, so
    a point-in-time query is a single range lookup.
    """
    feed = read_table(
        spark, data_dir, "report_feed", "dr_no", "op", "status_desc", *CHANGE_ORDER
    )
    state = (
        when(is_delete(), "deleted")
        .when(is_closed(), "closed")
        .when(col("status_desc").isin(*OPEN_STATUSES), "open")
        .otherwise("unknown")
    )
    changes = feed.select("dr_no", *CHANGE_ORDER, state.alias("state")).distinct()
    return collapse_runs(changes, "dr_no", CHANGE_ORDER, "state").toDF(
        "dr_no", "period_no", "state", "valid_from", "valid_to", "changes"
    )


def daily_case_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports in the change feed that entered and exited each state per day.

    ``reports`` is the end-of-day count for the state. A state has no row for days without
    transitions.
    """
    transitions = case_status_history(spark, data_dir).unpivot(
        "state", ["valid_from", "valid_to"], "edge", "at"
    )
    by_state_and_day = transitions.dropna(subset="at").groupBy(
        "state", to_date("at").alias("day")
    )
    daily_counts = by_state_and_day.agg(
        count_if(col("edge") == "valid_from").alias("entered"),
        count_if(col("edge") == "valid_to").alias("exited"),
    )
    cumulative_window = Window.partitionBy("state").orderBy("day")
    return daily_counts.withColumn(
        "reports", F.sum(col("entered") - col("exited")).over(cumulative_window)
    )
