"""Output writers. Executors write the files; file name order follows the DataFrame's sort order."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter

from beatbook.functions import ColumnLike
from beatbook.sources.csv_files import CSV_OPTIONS
from beatbook.sources.files import has_non_spark_files
from beatbook.workspace import join_path

# Restarts rely on the success marker, so enable it even if the cluster config disables it.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _create_overwrite_writer(
    df: DataFrame, path: str, *partition_by: str
) -> DataFrameWriter:
    """Create an overwrite-mode writer, raising if ``path`` contains anything but Spark output."""
    if has_non_spark_files(df.sparkSession, path, *partition_by):
        raise FileExistsError(
            f"{path} is not an earlier result and will not be replaced"
        )
    return (
        df.write.mode("overwrite")
        .options(**_SUCCESS_MARKER_OPTIONS)
        .partitionBy(*partition_by)
    )


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write Parquet to ``path``, overwriting any previous output, and read it back."""
    _create_overwrite_writer(df, path, *partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet_subfolder(df: DataFrame, folder: str) -> str:
    """Write Parquet to a new subfolder and return its path. Never overwrites existing data."""
    path = join_path(folder, uuid.uuid4().hex)
    df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(path)
    return path


def restore_write_order(df: DataFrame) -> DataFrame:
    """Sort rows read from Parquet into write order, since Spark reads the largest file first."""
    if len(df.inputFiles()) <= 1:
        return df
    return df.orderBy("_metadata.file_name", "_metadata.row_index")


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with headers to ``path``, overwriting any previous output, and read it back.

    Empty strings are read back as null.
    """
    _create_overwrite_writer(df, path).options(**CSV_OPTIONS).csv(path, header=True)
    reader = df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS)
    return reader.csv(path, header=True, multiLine=True, lineSep="\n")


def write_text(df: DataFrame, path: str, line_col: ColumnLike = "line") -> DataFrame:
    """Write one UTF-8 line per row and read the output back as a ``line`` column.

    Fails without changing anything if ``path`` exists.
    """
    df.select(line_col).write.mode("errorifexists").text(path)
    return df.sparkSession.read.text(path, lineSep="\n").toDF("line")
