"""An archive of all reports, partitioned by report year.

Each append or compaction writes a new commit under ``steps``, with one partition folder per year.
A commit is visible only once complete. Compaction first writes a manifest of the partitions it
replaces, so completing the commit supersedes them atomically. Superseded partitions stay on disk.
Only one writer at a time is supported.
"""

import uuid
from collections import defaultdict, deque
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from beatbook.functions.dates import parse_report_date
from beatbook.operators.joins import lookup_join
from beatbook.operators.rows import union_by_name
from beatbook.sources.csv_files import parse_delivery_lines
from beatbook.sources.files import (
    list_child_names,
    get_file_sizes,
    list_completed_folders,
)
from beatbook.sources.schemas import REPORT_COLUMNS, text_schema
from beatbook.sources.sinks import write_parquet
from beatbook.sources.tables import read_reports, read_table
from beatbook.workspace import join_path, resolve_table_folder

_SCHEMA = (
    text_schema(["source", *REPORT_COLUMNS])
    .add("report_year", "integer")
    .add("late", "boolean")
)
_UNKNOWN_YEAR_PARTITION = "unknown"


class ReportArchive:
    """A year-partitioned Parquet archive of reports, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.steps = join_path(folder, "steps")
        self.notes = join_path(folder, "retired")

    def is_started(self) -> bool:
        """Return whether the initial load of the extracts has been committed."""
        return bool(list_completed_folders(self.spark, self.steps))

    def start(self, extracts: DataFrame) -> None:
        """Run the initial load from ``extracts``, which must have a ``source`` column."""
        self._add(extracts.withColumn("late", lit(False)))

    def add_deliveries(self, lines: DataFrame) -> None:
        """Append records from the CSV files in ``lines``, skipping files already ingested."""
        ingested_files = (
            self._scan(self._parts()).filter("late").selectExpr("source AS file_name")
        )
        new_lines = lookup_join(
            lines, ingested_files.distinct(), ["file_name"], "left_anti"
        )
        records = parse_delivery_lines(new_lines).withColumnRenamed(
            "file_name", "source"
        )
        self._add(records.withColumn("late", lit(True)))

    def merge_small_files(self, file_bytes: int) -> None:
        """Compact partitions whose average file size is under half of ``file_bytes``.

        A year is rewritten only if that reduces its file count. Each output file is written by a
        separate task, which reads only the files it replaces.
        """
        small_partitions = defaultdict(list)
        sizes_by_year = defaultdict(dict)
        for partition in self._parts():
            file_sizes = get_file_sizes(
                self.spark, join_path(self.steps, partition), "part-*"
            )
            if 2 * sum(file_sizes.values()) < file_bytes * len(file_sizes):
                year = partition.partition("/")[2]
                small_partitions[year].append(partition)
                sizes_by_year[year] |= {
                    join_path(partition, name): size
                    for name, size in file_sizes.items()
                }
        file_groups = {
            year: _bin_pack_files(file_sizes, file_bytes)
            for year, file_sizes in sizes_by_year.items()
        }
        if years := [
            year
            for year in small_partitions
            if len(file_groups[year]) < len(sizes_by_year[year])
        ]:
            commit = uuid.uuid4().hex
            superseded = [
                partition for year in years for partition in small_partitions[year]
            ]
            manifest = self.spark.range(1, numPartitions=1).select(
                lit(superseded).alias("parts")
            )
            write_parquet(manifest, join_path(self.notes, commit))
            scans = (
                self._scan(group).coalesce(1)
                for year in years
                for group in file_groups[year]
            )
            # Without the empty scan, Spark would run this union of single partitions as one task.
            compacted = union_by_name(self._scan([]), *scans)
            write_parquet(
                _with_year_partition(compacted), join_path(self.steps, commit), "year"
            )

    def read(self, years: Sequence[int | None] | None = None) -> DataFrame:
        """Read all reports, or only those for ``years``, pruning the other partitions."""
        return self._scan(self._parts(years)).select(
            "report_year", "source", *REPORT_COLUMNS
        )

    def _add(self, reports: DataFrame) -> None:
        with_year = reports.withColumn(
            "report_year", F.year(parse_report_date("date_rptd"))
        )
        rebalanced = with_year.select(*_SCHEMA.names).hint("rebalance", "report_year")
        write_parquet(
            _with_year_partition(rebalanced),
            join_path(self.steps, uuid.uuid4().hex),
            "year",
        )

    def _parts(self, years: Sequence[int | None] | None = None) -> list[str]:
        """List the active partition folders as ``<commit>/year=<year>`` paths."""
        commits = list_completed_folders(self.spark, self.steps)
        compactions = set(commits) & set(list_completed_folders(self.spark, self.notes))
        reader = self.spark.read.schema("parts array<string>")
        manifests = reader.parquet(
            *(join_path(self.notes, commit) for commit in compactions)
        ).collect()
        superseded = {
            partition for manifest in manifests for partition in manifest.parts
        }
        requested = years and {
            f"year={_UNKNOWN_YEAR_PARTITION if year is None else year}"
            for year in years
        }
        partitions = (
            f"{commit}/{name}"
            for commit in commits
            for name in list_child_names(
                self.spark, join_path(self.steps, commit), "year=*"
            )
            if years is None or name in requested
        )
        return [partition for partition in partitions if partition not in superseded]

    def _scan(self, relative_paths: Sequence[str]) -> DataFrame:
        paths = (join_path(self.steps, path) for path in relative_paths)
        return self.spark.read.schema(_SCHEMA).parquet(*paths, recursiveFileLookup=True)


def _bin_pack_files(file_sizes: Mapping[str, int], max_bytes: int) -> list[list[str]]:
    """Bin-pack files into groups of at most ``max_bytes``. An oversized file gets its own group."""
    pending = deque(sorted(file_sizes, key=file_sizes.get))
    groups = []
    while pending:
        group = [pending.pop()]
        remaining_bytes = max_bytes - file_sizes[group[0]]
        while pending and file_sizes[pending[0]] <= remaining_bytes:
            remaining_bytes -= file_sizes[pending[0]]
            group.append(pending.popleft())
        groups.append(group)
    return groups


def _with_year_partition(reports: DataFrame) -> DataFrame:
    partition_value = coalesce(
        col("report_year").cast("string"), lit(_UNKNOWN_YEAR_PARTITION)
    )
    return reports.withColumn("year", partition_value)


def archive_reports_by_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_bytes: int = 2**28,
) -> DataFrame:
    """Archive the extracts and all CSV deliveries by report year, then compact small files.

    Only the first run for an output folder reads the extracts. Redelivered files are skipped, and
    an interrupted run neither loses nor duplicates rows. Returns the full archive.
    """
    archive = ReportArchive(
        spark, resolve_table_folder(spark, "report_archive", output_dir)
    )
    if not archive.is_started():
        extracts = read_reports(spark, data_dir, "source_table", *REPORT_COLUMNS)
        archive.start(extracts.withColumnRenamed("source_table", "source"))
    lines = read_table(
        spark, data_dir, "crime_csv_lines", "file_name", "line_no", "line_text"
    )
    archive.add_deliveries(lines)
    archive.merge_small_files(file_bytes)
    return archive.read()
