"""Streaming jobs that process newly filed reports (inserts in the change feed)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_sub, explode, sequence, to_date

from beatbook.operators.aggregates import count_by, sums
from beatbook.plans.changes.merging import is_insert, sent_later_than
from beatbook.plans.definitions import (
    read_stations,
    filter_located,
    filter_weapon_reports,
    with_area,
    with_division_station,
)
from beatbook.sources.schemas import FEED_SCHEMA
from beatbook.sources.tables import read_codebook
from beatbook.sources.versioned import AppendOnlyTable, VersionedTable
from beatbook.streaming.running import deduplicate_changes, run_stream, stream_feed
from beatbook.workspace import join_path, materialize, resolve_table_folder

_ALERT_SCHEMA = "change_id bigint, dr_no string, division string, station_id string, distance_km double"


def stream_weapon_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route each newly filed weapon incident to the nearest station in its division.

    Each alert is appended once and never retracted. The codebook and stations are reloaded for
    every batch, so changes to them apply without a restart.
    """
    folder = resolve_table_folder(spark, "weapon_alerts", output_dir)
    alerts = AppendOnlyTable(spark, join_path(folder, "alerts"), _ALERT_SCHEMA)

    def process_batch(filings: DataFrame, batch_id: int) -> None:
        weapon_reports = filter_weapon_reports(
            materialize(filings), read_codebook(spark, data_dir)
        )
        stations = read_stations(spark, data_dir, "station_id")
        alerts.append(
            batch_id, with_division_station(filter_located(weapon_reports), stations)
        )

    inserts = stream_feed(spark, data_dir).filter(is_insert())
    projected = inserts.select(
        "change_id", "dr_no", "area_name", "mocodes", "lat", "lon"
    )
    run_stream(
        spark,
        deduplicate_changes(projected).writeStream.foreachBatch(process_batch),
        folder,
        interval,
    )
    return alerts.read()


def count_in_windows(filings: DataFrame, days: int) -> DataFrame:
    """Count ``reports`` per ``area`` over sliding windows of ``days`` days with a one-day slide."""
    daily_counts = count_by(
        with_area(filings), ["area", to_date("changed_at").alias("day")], "reports"
    )
    window_starts = explode(sequence(date_sub("day", days - 1), "day"))
    windows = daily_counts.withColumn("window_start", window_starts)
    return windows.groupBy("area", "window_start").agg(*sums("reports"))


def stream_area_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    days: int = 7,
    too_late_hours: int = 72,
) -> DataFrame:
    """Count newly filed reports per area over sliding windows, including partial windows.

    Inserts sent too late are routed to the ``too_late`` table instead. Lateness is based on each
    row's ``changed_at`` and ``sent_at``; a watermark would make the result depend on arrival order.
    """
    folder = resolve_table_folder(spark, "area_windows", output_dir)
    schema = "area string, window_start date, reports bigint"
    windows = VersionedTable(
        spark, join_path(folder, "windows"), schema, ["area", "window_start"]
    )
    late_filings = AppendOnlyTable(spark, join_path(folder, "too_late"), FEED_SCHEMA)

    def process_batch(filings: DataFrame, batch_id: int) -> None:
        filings = materialize(filings)
        is_too_late = sent_later_than(too_late_hours)
        late_filings.append(batch_id, filings.filter(is_too_late))
        windows.add(batch_id, count_in_windows(filings.filter(~is_too_late), days))

    inserts = deduplicate_changes(stream_feed(spark, data_dir).filter(is_insert()))
    run_stream(spark, inserts.writeStream.foreachBatch(process_batch), folder, interval)
    return windows.read()
