"""Sorted, sequentially numbered export of all reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from beatbook.functions.dates import parse_report_date
from beatbook.operators.ordering import with_position
from beatbook.sources.sinks import write_csv
from beatbook.sources.tables import read_reports
from beatbook.workspace import resolve_table_folder


def export_reports_in_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all reports to CSV, sorted by report date and numbered sequentially.

    Files are written in parallel; reading them in name order yields rows in ``entry_no`` order.
    """
    detail_columns = ("dr_no", "area_name", "crm_cd_desc")
    reports = read_reports(spark, data_dir, "date_rptd", *detail_columns)
    entries = reports.select(
        parse_report_date("date_rptd").alias("reported_on"), *detail_columns
    )
    numbered = with_position(
        entries, [asc_nulls_last(c) for c in entries.columns], "entry_no"
    )
    write_csv(numbered, resolve_table_folder(spark, "report_register", output_dir))
    return numbered
