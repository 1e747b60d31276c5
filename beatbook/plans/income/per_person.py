"""Income per person: a ZIP code's median household income divided by its average household size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from beatbook.functions.numbers import (
    Rounding,
    parse_currency,
    ratio,
    to_integer,
    to_number,
)
from beatbook.functions.text import escape_quoted, format_row, unescape_quoted, zero_pad
from beatbook.operators.joins import many_to_many_join
from beatbook.operators.rows import (
    with_columns_no_pushdown,
    require_nonzero,
    require_not_null,
    require_positive,
)
from beatbook.sources.csv_files import scan_csv
from beatbook.sources.sinks import write_csv, write_parquet, write_text
from beatbook.sources.tables import read_table, select_columns
from beatbook.workspace import resolve_run_folder

CENSUS_COLUMNS = ("zip_code", "average_household_size")
INCOME_COLUMNS = ("zip_code", "estimated_median_income")

_REPORT_LINE_PATTERN = r"(?s)\A\('(.*)', (\S+)\)\z"


def _with_padded_zip(df: DataFrame) -> DataFrame:
    """Drop null ZIP codes and zero-pad the rest for joins, as spreadsheets strip leading zeros."""
    return require_not_null(df, "zip_code").withColumn("zip_code", zero_pad("zip_code"))


def parse_household_sizes(census: DataFrame) -> DataFrame:
    """Return the zero-padded ``zip_code`` and household ``size`` (null if unparseable)."""
    sizes = with_columns_no_pushdown(
        _with_padded_zip(census), size=to_number("average_household_size")
    )
    return sizes.select("zip_code", "size")


def parse_household_incomes(income: DataFrame) -> DataFrame:
    """Return the zero-padded ``zip_code`` and household ``income`` (null if unparseable)."""
    incomes = with_columns_no_pushdown(
        _with_padded_zip(income), income=parse_currency("estimated_median_income")
    )
    return incomes.select("zip_code", "income")


def read_census_and_income(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the census and income columns needed to compute income per person."""
    return (
        read_table(spark, data_dir, "zip_census", *CENSUS_COLUMNS),
        read_table(spark, data_dir, "zip_income", *INCOME_COLUMNS),
    )


def compute_income_per_person(
    census: DataFrame,
    income: DataFrame,
    keep_negative: bool = False,
    mode: Rounding = "half_up",
) -> DataFrame:
    """Join valid census and income rows on ``zip_code`` and compute ``income_per_person``.

    Duplicate ZIP codes fan out in the many-to-many join; skewed keys are spread across tasks.
    """
    filter_valid = require_nonzero if keep_negative else require_positive
    sizes = filter_valid(parse_household_sizes(census), "size")
    joined = many_to_many_join(
        sizes, filter_valid(parse_household_incomes(income), "income"), "zip_code"
    )
    return joined.select(
        "zip_code", ratio("income", "size", mode=mode).alias("income_per_person")
    )


def read_zip_incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum :func:`income_per_person` value per ``zip_code`` as ``income``.

    This equals maximum income divided by minimum household size, which avoids a many-to-many join.
    """
    census, income = read_census_and_income(spark, data_dir)
    sizes_by_zip = require_positive(parse_household_sizes(census), "size").groupBy(
        "zip_code"
    )
    incomes_by_zip = require_positive(
        parse_household_incomes(income), "income"
    ).groupBy("zip_code")
    joined = sizes_by_zip.agg(F.min("size").alias("size")).join(
        incomes_by_zip.agg(F.max("income").alias("income")), "zip_code"
    )
    return joined.select("zip_code", ratio("income", "size").alias("income"))


def read_zip_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum positive integer ``population`` per ``zip_code`` in the census."""
    census = read_table(spark, data_dir, "zip_census", "zip_code", "total_population")
    parsed = with_columns_no_pushdown(
        _with_padded_zip(census), population=to_integer("total_population").cast("long")
    )
    populations_by_zip = parsed.filter("population > 0").groupBy("zip_code")
    return populations_by_zip.agg(F.max("population").alias("population"))


def plan_income_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the DataFrame for :func:`income_per_person` without writing it."""
    return compute_income_per_person(*read_census_and_income(spark, data_dir))


def income_per_person(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write estimated income per person for ZIP codes with positive income and household size."""
    folder = resolve_run_folder(spark, "income_per_person", output_dir, run_id)
    return write_parquet(plan_income_report(spark, data_dir), folder)


def income_per_person_from_csv(
    spark: SparkSession,
    census_csv: str,
    income_csv: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Compute income per person directly from the two source files and write it as CSV.

    Columns are read as strings because schema inference would strip leading zeros from ZIP codes.
    """
    census = select_columns(
        scan_csv(spark, census_csv, multiline), "zip_census", CENSUS_COLUMNS
    )
    income = select_columns(
        scan_csv(spark, income_csv, multiline), "zip_income", INCOME_COLUMNS
    )
    folder = resolve_run_folder(spark, "income_per_person_csv", output_dir, run_id)
    return write_csv(compute_income_per_person(census, income), folder)


def income_per_person_text_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write income per person as lines like ``('00501', 33333.333333)``; return what they hold.

    This report keeps negative figures and rounds halves to even. Fails if the run's folder exists.
    """
    census, income = read_census_and_income(spark, data_dir)
    report = compute_income_per_person(
        census, income, keep_negative=True, mode="half_even"
    )
    line = format_row("('%s', %.6f)", escape_quoted("zip_code"), "income_per_person")
    folder = resolve_run_folder(
        spark, "income_per_person_text_report", output_dir, run_id
    )
    return write_text(report, folder, line).select(
        unescape_quoted(regexp_extract("line", _REPORT_LINE_PATTERN, 1)).alias(
            "zip_code"
        ),
        regexp_extract("line", _REPORT_LINE_PATTERN, 2)
        .cast("double")
        .alias("income_per_person"),
    )
