"""Aggregates maintained incrementally as reports are inserted, updated and deleted.

An update must retract the report's previous contribution. These jobs therefore store the report
columns they need in a table, merge each batch into it, and adjust their totals by the rows that the
merge added and removed. Totals are never recomputed from scratch.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatbook.operators.ranking import sort_by_measure
from beatbook.plans.changes.merging import ReportTable
from beatbook.plans.closure.ranking import (
    TOTALS_SCHEMA,
    YEAR_AND_PRECINCT,
    closure_totals,
    top_precincts,
)
from beatbook.plans.definitions import CASE_COLUMNS, to_cases
from beatbook.plans.victims.age_groups import count_victims_by_age_group
from beatbook.sources.tables import read_reports
from beatbook.sources.versioned import VersionedTable
from beatbook.streaming.running import run_stream, stream_feed
from beatbook.workspace import join_path, resolve_table_folder


@dataclass(frozen=True)
class LiveTotals:
    """Incrementally maintained counts over a report table. ``count`` defines the aggregation."""

    reports: ReportTable
    totals: VersionedTable
    count: Callable[[DataFrame], DataFrame]

    def start(self, history: DataFrame) -> None:
        """Initialize version 0 from historical reports that predate the feed."""
        self.reports.start(history)
        self.totals.replace(0, self.count(self.reports.rows(before=1)))

    def apply(self, version: int, changes: DataFrame) -> None:
        """Merge a batch of changes into the reports and adjust the counts to match."""
        self.reports.merge(version, changes)
        keys = self.totals.keys
        removed = self.count(self.reports.removed(version))
        retractions = removed.withColumns(
            {name: -col(name) for name in removed.drop(*keys).columns}
        )
        self.totals.add(
            version, self.count(self.reports.added(version)).unionByName(retractions)
        )


def stream_assault_victims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain aggravated assault victim counts per age group from the change feed.

    An update can move a victim between groups. Groups whose count reaches zero are dropped.
    """
    folder = resolve_table_folder(spark, "live_assault_victims", output_dir)
    schema = "age_group string, victims bigint"
    live_totals = LiveTotals(
        ReportTable(spark, join_path(folder, "reports"), ("crm_cd_desc", "vict_age")),
        VersionedTable(spark, join_path(folder, "victims"), schema, ["age_group"]),
        lambda reports: count_victims_by_age_group(reports, invalid="drop"),
    )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        live_totals.apply(batch_id + 1, changes)

    feed = stream_feed(spark, data_dir)
    run_stream(spark, feed.writeStream.foreachBatch(process_batch), folder, interval)
    return sort_by_measure(live_totals.totals.read(), "victims", "age_group")


def stream_top_precincts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each year's top three precincts by closure rate, bootstrapped from the extracts."""
    folder = resolve_table_folder(spark, "live_top_precincts", output_dir)
    live_totals = LiveTotals(
        ReportTable(spark, join_path(folder, "reports"), CASE_COLUMNS),
        VersionedTable(
            spark, join_path(folder, "totals"), TOTALS_SCHEMA, YEAR_AND_PRECINCT
        ),
        lambda reports: closure_totals(to_cases(reports)),
    )
    schema = "year int, precinct string, closed_case_rate double, rank int"
    ranking = VersionedTable(
        spark, join_path(folder, "ranking"), schema, ["year", "rank"]
    )

    def refresh_ranking(version: int) -> None:
        ranking.replace(
            version, top_precincts(live_totals.totals.read(before=version + 1))
        )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        live_totals.apply(batch_id + 1, changes)
        refresh_ranking(batch_id + 1)

    feed = stream_feed(spark, data_dir)
    if ranking.next_version() == 0:
        live_totals.start(read_reports(spark, data_dir, "dr_no", *CASE_COLUMNS))
        refresh_ranking(0)
    run_stream(spark, feed.writeStream.foreachBatch(process_batch), folder, interval)
    return ranking.read().orderBy("year", "rank")
