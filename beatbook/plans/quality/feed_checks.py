"""Delivery quality metrics for the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    isnotnull,
    isnull,
    to_date,
)

from beatbook.operators.aggregates import count_by
from beatbook.operators.joins import lookup_join
from beatbook.plans.changes.merging import is_insert, sent_later_than
from beatbook.sources.tables import read_reports, read_table
from beatbook.workspace import materialize


def feed_health(spark: SparkSession, data_dir: str, late_hours: int = 24) -> DataFrame:
    """Count duplicate, late, out-of-order and orphaned change events per send date.

    ``redeliveries`` counts deliveries beyond the first. ``overtaking`` counts changes sent before
    their report's insert, and ``orphans`` those whose report has no extract row or insert event.
    """
    columns = ("change_id", "dr_no", "op", "changed_at", "sent_at")
    feed = read_table(spark, data_dir, "report_feed", *columns)
    changes = materialize(count_by(feed, columns, "deliveries"))
    changed_keys = changes.select("dr_no").distinct()
    extract_keys = lookup_join(
        read_reports(spark, data_dir, "dr_no"), changed_keys, ["dr_no"], "left_semi"
    )
    inserts = changes.filter(is_insert()).select("dr_no", "sent_at")
    known_reports = (
        inserts.unionByName(extract_keys, allowMissingColumns=True)
        .groupBy("dr_no")
        .agg(
            F.min("sent_at").alias("inserted_at"),
            every(isnotnull("sent_at")).alias("new"),
        )
    )
    precedes_insert = col("new") & (col("sent_at") < col("inserted_at"))
    return (
        lookup_join(changes, known_reports, ["dr_no"], "left")
        .groupBy(to_date("sent_at").alias("sent_on"))
        .agg(
            count("*").alias("changes"),
            F.sum(col("deliveries") - 1).alias("redeliveries"),
            count_if(sent_later_than(late_hours)).alias("late"),
            count_if(precedes_insert).alias("overtaking"),
            count_if(isnull("new")).alias("orphans"),
        )
    )
