"""Readers for the input tables, each stored in the data folder as ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from beatbook.operators.rows import union_by_name
from beatbook.sources.codebook import parse_codebook
from beatbook.sources.files import exists
from beatbook.sources.schemas import EXTRACTS, REPORT_COLUMNS, SOURCE_HEADERS
from beatbook.workspace import join_path


class MissingInputError(LookupError):
    """Raised when a required table or column is missing from the data folder."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return join_path(data_dir, f"{name}.parquet")


def select_columns(
    df: DataFrame, table_name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` from an input table, or all columns if none are given.

    Source file headers, which the ingest job preserves, are first renamed to the canonical
    column names.
    """
    header_to_column = {
        header: column for column, header in SOURCE_HEADERS.get(table_name, {}).items()
    }
    canonical_names = [header_to_column.get(header, header) for header in df.columns]
    if missing := [column for column in columns if column not in canonical_names]:
        raise MissingInputError(
            f"table {table_name} lacks the columns {', '.join(missing)}"
        )
    df = df.toDF(*canonical_names)
    return df.select(*columns) if columns else df


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read an input table, optionally selecting only ``columns``."""
    path = table_path(data_dir, name)
    if not exists(spark, path):
        raise MissingInputError(f"table {name} is missing: there is no {path}")
    return select_columns(spark.read.parquet(path), name, columns)


def read_reports(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read all extracts and union them by column name, keeping duplicates.

    ``columns`` defaults to the report columns and may include ``source_table``, the extract name.
    """
    columns = columns or REPORT_COLUMNS
    stored_columns = [name for name in columns if name != "source_table"]
    extracts = (
        read_table(spark, data_dir, name, *stored_columns).withColumn(
            "source_table", lit(name)
        )
        for name in EXTRACTS
    )
    return union_by_name(*extracts).select(*columns)


def read_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``code`` and ``description`` from the ingested codebook, falling back to raw lines."""
    if exists(spark, table_path(data_dir, "mo_codes")):
        return read_table(spark, data_dir, "mo_codes", "code", "description")
    return parse_codebook(read_table(spark, data_dir, "mo_code_lines", "line_text"))
