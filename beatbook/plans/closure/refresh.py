"""Incrementally refresh closure totals from CSV deliveries without rereading historical data."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators.joins import lookup_join
from beatbook.plans.closure.ranking import (
    TOTALS_SCHEMA,
    YEAR_AND_PRECINCT,
    closure_totals,
    with_closure_rate,
)
from beatbook.plans.definitions import to_cases, read_cases
from beatbook.sources.csv_files import parse_delivery_lines
from beatbook.sources.sinks import write_parquet
from beatbook.sources.tables import read_table
from beatbook.sources.versioned import VersionedTable
from beatbook.workspace import join_path, materialize, resolve_table_folder


class ClosureStore:
    """Stored totals per year and precinct, with a manifest of the loaded files.

    Each version has its own manifest, written just before the totals. Committing the totals
    commits both atomically, so each file is counted exactly once even if a run is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.totals = VersionedTable(
            spark, join_path(folder, "totals"), TOTALS_SCHEMA, YEAR_AND_PRECINCT
        )

    def is_started(self) -> bool:
        """Return whether the historical totals have been written."""
        return self.totals.next_version() > 0

    def start(self, cases: DataFrame) -> None:
        """Write the historical totals as version 0."""
        self.totals.replace(0, closure_totals(cases))

    def loaded_files(self) -> DataFrame:
        """Return the ``file_name`` of every delivery included in the current totals."""
        version = self.totals.next_version() - 1
        if version < 1:
            return self.spark.range(0).selectExpr("string(id) AS file_name")
        return self.spark.read.schema("file_name string").parquet(
            self._list_path(version)
        )

    def add_deliveries(self, lines: DataFrame) -> None:
        """Add the well-formed records in ``lines`` to the totals, skipping files already loaded."""
        if not self.is_started():
            raise RuntimeError(
                f"{self.folder} has no totals to add to; call start first"
            )
        version = self.totals.next_version()
        manifest = self.loaded_files()
        new_files = materialize(lines.select("file_name").distinct().subtract(manifest))
        if new_files.isEmpty():
            return
        new_lines = lookup_join(
            lines, new_files, ["file_name"], "left_semi", stored=True
        )
        cases = to_cases(parse_delivery_lines(new_lines).filter("well_formed"))
        write_parquet(manifest.unionByName(new_files), self._list_path(version))
        self.totals.add(version, closure_totals(cases))

    def rates(self) -> DataFrame:
        """Return the current totals with their closure rate."""
        return with_closure_rate(self.totals.read())

    def _list_path(self, version: int) -> str:
        return join_path(self.folder, f"loaded_files/{version:010d}")


def refresh_closure_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored closure rates from the CSV deliveries and return them.

    Only the first run for an output folder reads the extracts; later runs parse only new files.
    """
    store = ClosureStore(
        spark, resolve_table_folder(spark, "closure_rates", output_dir)
    )
    if not store.is_started():
        store.start(read_cases(spark, data_dir))
    lines = read_table(
        spark, data_dir, "crime_csv_lines", "file_name", "line_no", "line_text"
    )
    store.add_deliveries(lines)
    return store.rates()
