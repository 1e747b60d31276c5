"""Exactly-once streaming ingestion into Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from beatbook.functions.dates import parse_report_date
from beatbook.plans.changes.merging import sent_later_than
from beatbook.sources.csv_files import stream_delivery_files
from beatbook.streaming.running import (
    append_to_parquet,
    create_stream_reader,
    deduplicate_changes,
    stream_feed,
)
from beatbook.workspace import resolve_table_folder


def land_csv_deliveries(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    file_name: Column | None = None,
) -> DataFrame:
    """Ingest each CSV file in ``landing_dir`` exactly once, appending to a single table.

    Files must appear atomically, for example through a move. Returns the record count, malformed
    record count and report date range for each file in the table.
    """
    record_stream = stream_delivery_files(
        create_stream_reader(spark), landing_dir, file_name
    )
    folder = resolve_table_folder(spark, "landed_deliveries", output_dir)
    records = append_to_parquet(record_stream, folder, interval)
    return (
        records.withColumn("reported_on", parse_report_date("date_rptd"))
        .groupBy("file_name")
        .agg(
            count("*").alias("records"),
            count_if(~col("well_formed")).alias("malformed"),
            F.min("reported_on").alias("first_reported"),
            F.max("reported_on").alias("last_reported"),
        )
    )


def stream_ingest_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    late_hours: int = 24,
) -> DataFrame:
    """Ingest the deduplicated change feed with all its columns, flagging changes sent late."""
    changes = deduplicate_changes(stream_feed(spark, data_dir)).withColumns(
        {
            "reported_on": parse_report_date("date_rptd"),
            "late": sent_later_than(late_hours),
        }
    )
    ingested = append_to_parquet(
        changes, resolve_table_folder(spark, "landed_feed", output_dir), interval
    )
    return ingested.select(
        "change_id", "dr_no", "op", "changed_at", "reported_on", "late"
    )
