"""Jobs that convert CSV files and the codebook to Parquet tables with string columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, inline, length, lit, struct

from beatbook.functions import quoted_col
from beatbook.operators.rows import union_by_name
from beatbook.sources.codebook import parse_codebook, scan_codebook
from beatbook.sources.csv_files import parse_delivery_lines, scan_csv
from beatbook.sources.files import exists
from beatbook.sources.sinks import write_parquet
from beatbook.sources.tables import MissingInputError, read_table, table_path
from beatbook.workspace import run_concurrently, resolve_table_folder


@dataclass(frozen=True)
class Source:
    """An input file or directory and the name of its target dataset."""

    dataset: str
    path: str
    kind: Literal["csv", "codebook"] = "csv"
    multiline: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source with all columns as strings."""
        if self.kind == "codebook":
            return scan_codebook(spark, self.path)
        return scan_csv(spark, self.path, self.multiline)


def ingest_to_parquet(
    spark: SparkSession, sources: Sequence[Source], target: str
) -> DataFrame:
    """Convert each source to ``<target>/<dataset>.parquet``, overwriting any existing table.

    Column names and values are kept as strings, so ingestion is lossless and casting is left to
    downstream jobs, which can use ``target`` as their data directory. Nothing is written if a
    source is missing. Returns control totals of the written data per dataset and column: row
    count, non-null count and total character count.
    """
    datasets = [source.dataset for source in sources]
    if not datasets or len(set(datasets)) < len(datasets):
        raise ValueError(
            f"need at least one source and a different dataset for each: {datasets}"
        )
    if missing_paths := [
        source.path for source in sources if not exists(spark, source.path)
    ]:
        raise MissingInputError(f"source files are missing: {', '.join(missing_paths)}")

    def ingest_source(source: Source) -> DataFrame:
        written_df = write_parquet(
            source.read(spark), table_path(target, source.dataset)
        )
        return _compute_control_totals(source.dataset, written_df)

    return union_by_name(*run_concurrently(spark, ingest_source, sources))


def _compute_control_totals(dataset: str, df: DataFrame) -> DataFrame:
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count(quoted_col(name)).alias("filled"),
            coalesce(F.sum(length(quoted_col(name))), lit(0)).alias("characters"),
        )
        for name in df.columns
    )
    totals_df = df.agg(array(*column_stats).alias("columns"))
    return totals_df.select(lit(dataset).alias("dataset"), inline("columns"))


def ingest_crime_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV lines and write them as a reports table with string columns.

    Malformed lines (too few or too many fields) are kept and flagged for inspection.
    """
    lines_df = read_table(
        spark, data_dir, "crime_csv_lines", "file_name", "line_no", "line_text"
    )
    output_path = resolve_table_folder(spark, "delivered_reports.parquet", output_dir)
    return write_parquet(parse_delivery_lines(lines_df), output_path)


def ingest_mo_codebook(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the codebook lines and write them as a table of codes and descriptions."""
    lines_df = read_table(spark, data_dir, "mo_code_lines", "line_text")
    return write_parquet(
        parse_codebook(lines_df),
        resolve_table_folder(spark, "mo_codes.parquet", output_dir),
    )
