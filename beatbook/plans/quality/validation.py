"""Report validation and quarantine of invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, col, isnotnull, isnull, when

from beatbook.functions.dates import parse_report_date
from beatbook.functions.geo import is_valid_point
from beatbook.functions.numbers import to_integer, to_number
from beatbook.functions.text import is_blank
from beatbook.operators.codes import flag_any_code
from beatbook.operators.rows import with_columns_no_pushdown
from beatbook.sources.schemas import REPORT_COLUMNS
from beatbook.sources.sinks import write_parquet
from beatbook.sources.tables import read_codebook, read_reports
from beatbook.workspace import materialize, run_concurrently, resolve_table_folder


def with_validation_errors(reports: DataFrame, codebook: DataFrame) -> DataFrame:
    """Add a ``reasons`` array listing each row's failed checks; it is empty for valid rows."""
    prepared = flag_any_code(
        reports, "mocodes", codebook, "_unknown_code", listed=False
    )
    prepared = with_columns_no_pushdown(
        prepared, _lat=to_number("lat"), _lon=to_number("lon")
    )
    error_conditions = {
        "number": is_blank("dr_no"),
        "date": isnull(parse_report_date("date_rptd")),
        "area": is_blank("area_name"),
        "offense": is_blank("crm_cd_desc"),
        "status": is_blank("status_desc"),
        "age": isnotnull("vict_age") & isnull(to_integer("vict_age")),
        "point": ~is_valid_point("_lat", "_lon"),
        "code": col("_unknown_code"),
    }
    errors = array(
        *(
            when(condition, reason).otherwise("")
            for reason, condition in error_conditions.items()
        )
    )
    return with_columns_no_pushdown(prepared, reasons=array_remove(errors, "")).select(
        *reports.columns, "reasons"
    )


def validate_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the fields required by the standard reports and return the invalid rows.

    Valid rows are written unchanged to ``accepted_reports``. Invalid rows go to
    ``quarantined_reports`` with their source table and failure reasons. Every input row ends up
    in exactly one of the two tables.
    """
    reports = read_reports(spark, data_dir, "source_table", *REPORT_COLUMNS)
    validated = materialize(
        with_validation_errors(reports, read_codebook(spark, data_dir))
    )
    tables = {
        "accepted_reports.parquet": validated.filter("size(reasons) = 0").select(
            *REPORT_COLUMNS
        ),
        "quarantined_reports.parquet": validated.filter("size(reasons) > 0"),
    }

    def write_table(name: str) -> DataFrame:
        return write_parquet(
            tables[name], resolve_table_folder(spark, name, output_dir)
        )

    _, quarantined = run_concurrently(spark, write_table, list(tables))
    return quarantined.select("source_table", "dr_no", "reasons")
