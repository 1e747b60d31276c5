"""Reader for the modus operandi (MO) codebook: a text file with a code and description per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, isnotnull

from beatbook.functions.text import split_once, strip_whitespace


def parse_codebook(lines: DataFrame, column: str = "line_text") -> DataFrame:
    """Split each trimmed line on its first space into ``code`` and ``description``.

    Lines without a space are dropped. Duplicate lines and codes are preserved.
    """
    parts = split_once(strip_whitespace(column))
    entries = lines.select(
        get(parts, 0).alias("code"), get(parts, 1).alias("description")
    )
    return entries.filter(isnotnull("description"))


def scan_codebook(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse a codebook file."""
    return parse_codebook(spark.read.text(path), "value")
