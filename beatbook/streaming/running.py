"""Helpers for reading the change feed as a stream and running streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from beatbook.sources.files import exists
from beatbook.sources.schemas import FEED_SCHEMA
from beatbook.sources.tables import MissingInputError, table_path
from beatbook.workspace import join_path

FILES_PER_BATCH_SETTING = "spark.beatbook.maxFilesPerBatch"

# State grows with the feed, so store it on disk in RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader, applying the session's limit on files per micro-batch if set."""
    max_files = spark.conf.get(FILES_PER_BATCH_SETTING, None)
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )


def stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``report_feed`` table as a Parquet file stream."""
    if not exists(spark, table_path(data_dir, "report_feed")):
        raise MissingInputError(f"table report_feed is missing from {data_dir}")
    # Braces make the path a glob, which Spark accepts for a single file as well as a folder.
    pattern = table_path(data_dir, "{report_feed}")
    return create_stream_reader(spark).schema(FEED_SCHEMA).parquet(pattern)


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by ``change_id``, no matter how late a duplicate arrives."""
    return changes.dropDuplicates(["change_id"])


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    interval: str | None = None,
) -> None:
    """Process all available data and stop, or keep triggering every ``interval`` if it is set."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", join_path(folder, "checkpoint")
    ).trigger(**trigger)
    with _state_store_defaults(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_parquet(
    df: DataFrame, folder: str, interval: str | None = None
) -> DataFrame:
    """Write a stream to ``<folder>/table`` as Parquet and read the table back.

    Spark's file sink logs the files of each committed batch, and Spark reads only those files.
    """
    spark = df.sparkSession
    path = join_path(folder, "table")
    run_stream(
        spark, df.writeStream.format("parquet").option("path", path), folder, interval
    )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, which a query copies on start."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
