"""Parquet tables with versioned, atomic commits.

Plain Parquet cannot be updated in place, and neither overwrites nor appends are atomic. Each commit
therefore writes its own folder, which becomes visible only once Spark adds the success marker:

* ``append-<version>`` contains appended rows;
* ``upsert-<version>`` contains rows that replace all earlier rows with the same keys;
* ``digest-<version>`` is a compaction of consecutive upserts ending at that version;
* ``snapshot-<version>`` contains the full table.

An interrupted commit is invisible and safe to retry; a completed commit is not rewritten.
A table supports one writer at a time. This module never deletes superseded commits.
"""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, max_by, pmod, struct
from pyspark.sql.types import StructType

from beatbook.operators.aggregates import sums
from beatbook.operators.joins import lookup_join
from beatbook.operators.rows import union_by_name
from beatbook.operators.sizing import collect_if_small, shuffle_partitions
from beatbook.sources.files import (
    list_child_names,
    list_completed_folders,
    is_write_complete,
)
from beatbook.sources.sinks import write_parquet
from beatbook.workspace import join_path, materialize

Step = tuple[int, str]
# Maps a commit's bucket count to the IDs of the buckets to read. None reads all buckets.
BucketSelector = Callable[[int], set[int]] | None
RowFilter = Callable[[DataFrame], DataFrame]


def _keep_all_rows(rows: DataFrame) -> DataFrame:
    return rows


class _CommitLogTable:
    """Base class for tables stored as one folder per commit, identified by version and kind."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table has no commits."""
        return max((version for version, _ in self._steps()), default=-1) + 1

    def _steps(self) -> list[Step]:
        name_parts = (
            name.partition("-")
            for name in list_completed_folders(self.spark, self.folder)
        )
        return sorted(
            (int(version), kind) for kind, _, version in name_parts if version.isdigit()
        )

    def _path(self, kind: str, version: int) -> str:
        return join_path(self.folder, f"{kind}-{version:010d}")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )
        return df if paths else df.limit(0)

    def _has(self, kind: str, version: int) -> bool:
        return is_write_complete(self.spark, self._path(kind, version))


class AppendOnlyTable(_CommitLogTable):
    """A table that supports only appends."""

    def append(self, version: int, rows: DataFrame) -> None:
        """Append ``rows`` unless ``version`` is already committed."""
        if not self._has("append", version):
            write_parquet(
                rows.select(*self.schema.names), self._path("append", version)
            )

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan(
            [self._path(kind, version) for version, kind in self._steps()]
        )


class VersionedTable(_CommitLogTable):
    """A merge-on-read table that supports upserts by key.

    Every ``most_upserts`` upserts are compacted into a digest, that many digests into a larger one,
    and so on. Reads therefore merge few commits, and write amplification is logarithmic.
    ``most_upserts`` must not change during the lifetime of a table.

    With ``bucket_by``, each commit is partitioned into hash buckets of that column and sorted by
    it, so :meth:`read_matching` scans only a small part of the table for a small batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        most_upserts: int = 4,
        bucket_by: str | None = None,
    ):
        super().__init__(spark, folder, schema)
        self.keys = list(keys)
        self.most_upserts = most_upserts
        self.bucket_by = bucket_by

    def read(
        self, before: int | None = None, only: RowFilter = _keep_all_rows
    ) -> DataFrame:
        """Read the table's current state, or its state prior to version ``before``.

        ``only`` is a key filter applied to each commit's rows before they are merged.
        """
        return self._merged(
            self.next_version() if before is None else before, only, None
        )

    def read_matching(self, batch: DataFrame, before: int) -> DataFrame:
        """Read the rows prior to version ``before`` whose ``bucket_by`` value occurs in ``batch``.

        Bucket pruning applies regardless of the number of distinct values.
        """
        column = self.bucket_by
        distinct_keys = batch.select(column).distinct()
        if (
            collected := collect_if_small(distinct_keys.select(column, F.hash(column)))
        ) is not None:
            values, hashes = (array.to_pylist() for array in collected.columns)
            in_batch = col(column).isin(values)
            return self._merged(
                before,
                lambda rows: rows.filter(in_batch),
                lambda num_buckets: {h % num_buckets for h in hashes},
            )
        keys = materialize(distinct_keys)

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return lookup_join(rows, keys, [column], "left_semi", stored=True)

        @functools.cache
        def select_buckets(num_buckets: int) -> set[int]:
            bucket_ids = keys.select(pmod(F.hash(column), num_buckets)).distinct()
            return {bucket_id for (bucket_id,) in bucket_ids.collect()}

        return self._merged(before, filter_by_keys, select_buckets)

    def upserted(self, version: int) -> DataFrame:
        """Read the rows written by the upsert at ``version``."""
        return self._step("upsert", version, None)

    def replace(self, version: int, rows: DataFrame) -> None:
        """Replace the table's contents with a snapshot of ``rows``."""
        self._write("snapshot", version, rows)

    def upsert(self, version: int, rows: DataFrame) -> None:
        """Upsert ``rows`` by key. Keys must be unique and non-null."""
        self._write("upsert", version, rows)
        if (span := self._span(version)) > 1:
            snapshot_version, deltas = self._live_steps(version + 1, version + 1 - span)
            if snapshot_version is None:
                self._write(
                    "digest", version, self._newest(deltas, _keep_all_rows, None)
                )

    def add(self, version: int, increments: DataFrame) -> None:
        """Add ``increments`` to a table of counts by key, dropping keys with all-zero counts."""
        measures = [name for name in self.schema.names if name not in self.keys]
        combined = self.read(before=version).unionByName(increments)
        totals = combined.groupBy(*self.keys).agg(*sums(*measures))
        self.replace(
            version, totals.filter(" OR ".join(f"{name} != 0" for name in measures))
        )

    def compact(self) -> None:
        """Write the current state as a single snapshot so that reads need no merge."""
        if (version := self.next_version() - 1) >= 0:
            self.replace(version, self.read())

    def _write(self, kind: str, version: int, rows: DataFrame) -> None:
        if self._has(kind, version):
            return
        rows = rows.select(*self.schema.names)
        path = self._path(kind, version)
        if self.bucket_by is None:
            write_parquet(rows, path)
            return
        # Encode the bucket count in each bucket's name so that it can vary between commits.
        num_buckets = shuffle_partitions(rows)
        bucket = concat_ws(
            "-of-", pmod(F.hash(self.bucket_by), num_buckets), lit(num_buckets)
        )
        bucketed = rows.withColumn("bucket", bucket).hint("rebalance", "bucket")
        write_parquet(
            bucketed.sortWithinPartitions("bucket", self.bucket_by), path, "bucket"
        )

    def _step(
        self, kind: str, version: int, bucket_selector: BucketSelector
    ) -> DataFrame:
        """Read one commit, optionally pruned to the selected buckets."""
        path = self._path(kind, version)
        first_bucket = (
            None
            if bucket_selector is None
            else next(list_child_names(self.spark, path, "bucket=*"), None)
        )
        if first_bucket is None:
            return self._scan([path])
        num_buckets = int(first_bucket.rpartition("-")[2])
        bucket_ids = ",".join(map(str, bucket_selector(num_buckets)))
        buckets = list_child_names(
            self.spark, path, f"bucket={{{bucket_ids}}}-of-{num_buckets}"
        )
        return self._scan([join_path(path, name) for name in buckets])

    def _span(self, version: int) -> int:
        """Return the number of versions a digest at ``version`` covers, or 1 if none is due."""
        span = 1
        while version and version % (span * self.most_upserts) == 0:
            span *= self.most_upserts
        return span

    def _live_steps(
        self, before: int, min_version: int = 0
    ) -> tuple[int | None, list[Step]]:
        """Find the latest snapshot version and subsequent commits in ``[min_version, before)``.

        Checks success markers directly to avoid listing the table folder.
        """
        version, deltas = before - 1, []
        while version >= min_version:
            if self._has("snapshot", version):
                return version, deltas
            if (span := self._span(version)) > 1 and self._has("digest", version):
                deltas.append((version, "digest"))
                version -= span
                continue
            if self._has("upsert", version):
                deltas.append((version, "upsert"))
            version -= 1
        return None, deltas

    def _merged(
        self, before: int, only: RowFilter, bucket_selector: BucketSelector
    ) -> DataFrame:
        snapshot_version, deltas = self._live_steps(before)
        if snapshot_version is None:
            return (
                self._newest(deltas, only, bucket_selector)
                if deltas
                else self._scan([])
            )
        snapshot = only(self._step("snapshot", snapshot_version, bucket_selector))
        if not deltas:
            return snapshot
        updates = self._newest(deltas, only, bucket_selector)
        unchanged = lookup_join(
            snapshot, updates.select(*self.keys), self.keys, "left_anti"
        )
        return updates.unionByName(unchanged)

    def _newest(
        self, deltas: Sequence[Step], only: RowFilter, bucket_selector: BucketSelector
    ) -> DataFrame:
        """Return the latest row for each key across the given commits."""
        delta_dfs = (
            self._step(kind, v, bucket_selector).withColumn("_step", lit(v))
            for v, kind in deltas
        )
        rows = only(union_by_name(*delta_dfs))
        if len(deltas) == 1:
            return rows.select(*self.schema.names)
        latest_row = max_by(struct(*self.schema.names), "_step").alias("row")
        return rows.groupBy(*self.keys).agg(latest_row).select("row.*")
