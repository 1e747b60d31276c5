"""Recipes for previewing source files before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from beatbook.functions import quoted_col
from beatbook.operators.aggregates import count_by
from beatbook.operators.rows import explode_tokens
from beatbook.sources.codebook import scan_codebook
from beatbook.sources.csv_files import scan_csv, scan_csv_inferred
from beatbook.sources.schemas import EARLY_EXTRACT, LATE_EXTRACT, REPORT_COLUMNS
from beatbook.sources.tables import read_reports, select_columns


def reports_from_csv(
    spark: SparkSession, early_csv: str, late_csv: str, multiline: bool = False
) -> DataFrame:
    """Read and union both CSV extracts as strings, using the canonical column names."""
    early_reports = select_columns(
        scan_csv(spark, early_csv, multiline), EARLY_EXTRACT, REPORT_COLUMNS
    )
    late_reports = select_columns(
        scan_csv(spark, late_csv, multiline), LATE_EXTRACT, REPORT_COLUMNS
    )
    return early_reports.unionByName(late_reports)


def guess_csv_types(
    spark: SparkSession, csv: str, multiline: bool = False
) -> DataFrame:
    """Return the inferred type and non-null count of each column in a CSV file.

    A numeric column that is inferred as ``string`` contains at least one non-numeric value.
    """
    df = scan_csv_inferred(spark, csv, multiline)
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("inferred_type"),
            count(quoted_col(name)).alias("filled"),
        )
        for name, dtype in df.dtypes
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def codebook_mentions(spark: SparkSession, data_dir: str, codebook: str) -> DataFrame:
    """Count how often each code in a new codebook file appears in the reports."""
    report_codes = explode_tokens(
        read_reports(spark, data_dir, "mocodes"), "mocodes", "code"
    )
    code_counts = count_by(report_codes, ["code"], "mentions")
    return (
        scan_codebook(spark, codebook)
        .join(code_counts, "code", "left")
        .fillna(0, ["mentions"])
    )
