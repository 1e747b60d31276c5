"""Export rows as Parquet, CSV or text. Each recipe returns the data it wrote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatbook.functions.text import escape_quoted, format_row
from beatbook.plans.definitions import read_cases
from beatbook.sources.sinks import write_csv, write_parquet, write_text
from beatbook.workspace import resolve_run_folder


def _read_open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = read_cases(spark, data_dir, "dr_no", "premis_desc").filter(~col("closed"))
    return cases.select("dr_no", "reported_on", "precinct", "premis_desc")


OPEN_CASES_AS_PARQUET_SQL = """
SELECT dr_no, reported_on, precinct, premis_desc FROM cases WHERE NOT closed
"""


def open_cases_as_parquet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Export open cases as Parquet for downstream Spark jobs."""
    output_path = resolve_run_folder(spark, "open_cases_as_parquet", output_dir, run_id)
    return write_parquet(_read_open_cases(spark, data_dir), output_path)


OPEN_CASES_AS_CSV_SQL = """
SELECT nullif(dr_no, '') AS dr_no, reported_on, precinct, nullif(premis_desc, '') AS premis_desc
FROM cases WHERE NOT closed
"""


def open_cases_as_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Export open cases as CSV for use in spreadsheets."""
    output_path = resolve_run_folder(spark, "open_cases_as_csv", output_dir, run_id)
    return write_csv(_read_open_cases(spark, data_dir), output_path)


OPEN_CASES_AS_TEXT_SQL = r"""
SELECT printf('(''%s'', ''%s'')', reported_on::VARCHAR,
  replace(replace(regexp_replace(precinct, '[\\'']', '\\\0', 'g'), chr(10), '\n'), chr(13), '\r')
) AS line
FROM cases WHERE NOT closed
"""


def open_cases_as_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Export each open case's report date and precinct as a line of text."""
    report_date = col("reported_on").cast("string")
    line = format_row("('%s', '%s')", report_date, escape_quoted("precinct"))
    output_path = resolve_run_folder(spark, "open_cases_as_text", output_dir, run_id)
    return write_text(_read_open_cases(spark, data_dir), output_path, line)
