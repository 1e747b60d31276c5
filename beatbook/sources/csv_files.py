"""CSV readers. Columns are resolved by header for whole files and by position for deliveries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    isnull,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from beatbook.functions.text import is_blank
from beatbook.sources.schemas import REPORT_COLUMNS, text_schema

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark pads short records and truncates long ones, storing the raw line in this column either way.
_CORRUPT_RECORD_COLUMN = "_ragged_line"
_RECORD_SCHEMA = text_schema([*REPORT_COLUMNS, _CORRUPT_RECORD_COLUMN])
_RECORD_OPTIONS = {
    **CSV_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def scan_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV with a header, keeping values as raw strings. Empty strings become null.

    Set ``multiline`` if quoted fields contain line breaks. This makes files non-splittable.
    """
    return spark.read.options(**CSV_OPTIONS).csv(path, header=True, multiLine=multiline)


def scan_csv_inferred(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV with a header and infer the schema.

    Inference requires an extra pass and drops leading zeros from codes.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    return reader.csv(path, header=True, multiLine=multiline, inferSchema=True)


def parse_delivery_lines(lines: DataFrame) -> DataFrame:
    """Parse rows of ``file_name``, ``line_no`` and ``line_text``, skipping headers and blank lines.

    Returns ``file_name``, the report columns and ``well_formed``, which is true if the line had the
    expected number of fields. Missing fields are null and extra fields are dropped.
    """
    return _parse_records(lines.filter(col("line_no") != 1))


def stream_delivery_files(
    reader: DataStreamReader, folder: str, file_name: Column | None = None
) -> DataFrame:
    """Stream records from the CSV files in ``folder``, parsed as in :func:`parse_delivery_lines`.

    Only LF and CRLF line endings are recognized. Pass ``file_name`` to identify a delivery by
    something other than its file name, such as its subfolder.
    """
    if file_name is None:
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    raw_lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    line = regexp_replace("value", r"\r\z", "").alias("line_text")
    # Streams have no line numbers, but the header is always the first line of a file's first split.
    first_split_hash = when(
        col("_metadata.file_block_start") == 0, xxhash64("_metadata.file_path")
    )
    lines = raw_lines.select(
        file_name.alias("file_name"), line, first_split_hash.otherwise(0).alias("head")
    )
    return _parse_records(
        lines.mapInArrow(_drop_header_lines, "file_name string, line_text string")
    )


def _drop_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop header lines, detected as the rows where ``head`` changes to a nonzero value."""
    file_hashes = np.zeros(1, dtype=np.int64)
    for batch in batches:
        file_hashes = np.append(file_hashes[-1], batch["head"])
        yield batch.filter(
            (file_hashes[1:] == file_hashes[:-1]) | (file_hashes[1:] == 0)
        ).drop_columns("head")


def _parse_records(lines: DataFrame) -> DataFrame:
    fields = from_csv("line_text", _RECORD_SCHEMA.simpleString(), _RECORD_OPTIONS)
    parsed = lines.filter(~is_blank("line_text")).select(
        "file_name", inline(array(fields))
    )
    return parsed.select(
        "file_name",
        *REPORT_COLUMNS,
        isnull(_CORRUPT_RECORD_COLUMN).alias("well_formed")
    )
