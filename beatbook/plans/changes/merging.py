"""Merge the change feed into a stored report table.

Each changed report stores the timestamp and id of its latest change, and deletes leave a
tombstone. This allows changes to arrive late, duplicated or split across multiple runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, make_dt_interval, max_by, struct

from beatbook.operators.rows import require_not_null
from beatbook.sources.schemas import REPORT_COLUMNS, REPORT_DETAILS
from beatbook.sources.tables import read_reports, read_table
from beatbook.sources.versioned import VersionedTable
from beatbook.workspace import materialize, resolve_table_folder

# Changes to a report are applied in this order, regardless of arrival order.
CHANGE_ORDER = ("changed_at", "change_id")


def is_insert() -> Column:
    """Return whether a change inserts a new report."""
    return col("op") == "insert"


def is_delete() -> Column:
    """Return whether a change deletes its report. All other changes carry the full record."""
    return col("op") == "delete"


def sent_later_than(hours: int) -> Column:
    """Return whether a change was sent more than ``hours`` after it was made."""
    return col("sent_at") > col("changed_at") + make_dt_interval(hours=lit(hours))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each ``dr_no``."""
    latest = max_by(struct(*changes.columns), struct(*CHANGE_ORDER)).alias("change")
    return changes.groupBy("dr_no").agg(latest).select("change.*")


class ReportTable:
    """Versioned table of current reports (all or selected columns) that supports change merges."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        detail_cols: tuple[str, ...] = REPORT_DETAILS,
    ):
        self.columns = ("dr_no", *detail_cols)
        columns_ddl = ", ".join(f"{name} string" for name in self.columns)
        schema = f"{columns_ddl}, changed_at timestamp_ntz, change_id bigint, deleted boolean"
        self.versions = VersionedTable(
            spark, folder, schema, ["dr_no"], bucket_by="dr_no"
        )

    def start(self, reports: DataFrame) -> None:
        """Write ``reports``, including duplicates, as version 0 unless it already exists."""
        default_metadata = {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("long"),
            "deleted": lit(False),
        }
        self.versions.replace(0, reports.withColumns(default_metadata))

    def merge(self, version: int, feed: DataFrame) -> None:
        """Atomically upsert the latest change seen for each ``dr_no``, replacing all its rows.

        Only changed reports are written; unchanged reports remain in their existing files.
        """
        changes = feed.select(
            *self.columns, *CHANGE_ORDER, is_delete().alias("deleted")
        )
        latest = get_latest_changes(changes)
        # Version 0 contains no changes, so the first merge can skip the check for stale changes.
        self.versions.upsert(
            version, self._unapplied(latest, version) if version > 1 else latest
        )

    def rows(self, before: int | None = None) -> DataFrame:
        """Return the reports with their ``change_id``, either current or before a given version."""
        return self._visible(self.versions.read(before))

    def added(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by the merge at ``version``."""
        return self._visible(self.versions.upserted(version))

    def removed(self, version: int) -> DataFrame:
        """Return the previous rows replaced or deleted by the merge at ``version``."""
        return self._visible(
            self.versions.read_matching(self.versions.upserted(version), version)
        )

    def _unapplied(self, latest: DataFrame, version: int) -> DataFrame:
        """Return the changes newer than the last change applied to their report, if any."""
        latest = materialize(latest)
        sequence_key = struct(*CHANGE_ORDER)
        applied_changes = require_not_null(
            self.versions.read_matching(latest, version), "change_id"
        )
        joined = latest.join(
            applied_changes.select("dr_no", sequence_key.alias("applied")),
            "dr_no",
            "left",
        )
        return joined.filter(isnull("applied") | (sequence_key > col("applied")))

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("deleted")).select(*self.columns, "change_id")


def merge_report_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the report table and return all reports.

    The first run for an output folder loads the extracts. Updating an unknown or deleted report
    inserts it. The merge is idempotent, and an interrupted merge leaves the table unchanged.
    ``compact`` rewrites the table as a single snapshot, which helps if it is read often.
    """
    feed = read_table(
        spark, data_dir, "report_feed", "op", *CHANGE_ORDER, *REPORT_COLUMNS
    )
    table = ReportTable(
        spark, resolve_table_folder(spark, "current_reports", output_dir)
    )
    if table.versions.next_version() == 0:
        table.start(read_reports(spark, data_dir))
    table.merge(table.versions.next_version(), feed)
    if compact:
        table.versions.compact()
    return table.rows()
