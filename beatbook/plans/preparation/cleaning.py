"""Type casting, deduplication and coordinate imputation for the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, nullifzero, struct, year

from beatbook.functions.dates import (
    timestamp_at_minute,
    minute_of_day,
    parse_report_date,
)
from beatbook.functions.geo import is_valid_point
from beatbook.functions.numbers import to_integer, to_number
from beatbook.functions.text import normalize_address, split_tokens
from beatbook.operators.aggregates import count_by, smallest_row
from beatbook.operators.joins import lookup_join
from beatbook.operators.rows import with_columns_no_pushdown, require_not_null
from beatbook.plans.definitions import filter_valid_coordinates, with_coordinates
from beatbook.sources.schemas import LATE_EXTRACT, REPORT_COLUMNS, REPORT_DETAILS
from beatbook.sources.sinks import write_parquet
from beatbook.sources.tables import read_reports
from beatbook.workspace import materialize, resolve_table_folder


def typed_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all reports to one typed table so downstream jobs can skip parsing.

    Unparseable values and zero coordinates become null. The raw age string is kept alongside the
    parsed integer to distinguish missing ages from invalid ones.
    """
    reports = read_reports(spark, data_dir, "source_table", *REPORT_COLUMNS)
    reported_on = parse_report_date("date_rptd")
    typed = reports.select(
        "source_table",
        "dr_no",
        reported_on.alias("reported_on"),
        year(reported_on).alias("report_year"),
        timestamp_at_minute(
            parse_report_date("date_occ"), minute_of_day("time_occ")
        ).alias("occurred_at"),
        "area_name",
        "crm_cd_desc",
        "status_desc",
        "vict_age",
        to_integer("vict_age").alias("age"),
        split_tokens("mocodes").alias("mo_codes"),
        *(nullifzero(to_number(name)).alias(name) for name in ("lat", "lon")),
    )
    return write_parquet(
        typed, resolve_table_folder(spark, "typed_reports.parquet", output_dir)
    )


def dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by report number, keeping one whole row and the input row count as ``copies``.

    The later extract takes precedence. Within an extract, ties are broken by column values in
    ascending order, nulls last, so the result does not depend on input order.
    """
    reports = read_reports(spark, data_dir, *REPORT_COLUMNS, "source_table")
    deduplicated = (
        require_not_null(reports, "dr_no")
        .withColumn("overridden", col("source_table") != LATE_EXTRACT)
        .groupBy("dr_no")
        .agg(
            smallest_row(["overridden", *REPORT_DETAILS, "source_table"]).alias("row"),
            count("*").alias("copies"),
        )
    )
    row_fields = (f"row.{name}" for name in (*REPORT_DETAILS, "source_table"))
    return deduplicated.select("dr_no", *row_fields, "copies")


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates with the most frequent point for the same address.

    ``support`` is the number of reports at that address with the imputed point. If there are none,
    the coordinates are null.
    """
    reports = read_reports(spark, data_dir, "dr_no", "address", "lat", "lon")
    missing_coords = with_coordinates(reports).filter(~is_valid_point("lat", "lon"))
    missing_coords = materialize(
        missing_coords.select("dr_no", normalize_address("address").alias("address"))
    )

    normalized = with_columns_no_pushdown(
        reports.drop("dr_no"), address=normalize_address("address")
    )
    target_addresses = missing_coords.select("address").dropna().distinct()
    candidates = filter_valid_coordinates(
        lookup_join(normalized, target_addresses, ["address"], "left_semi")
    )
    point_counts = count_by(candidates, ["address", "lat", "lon"], "support")
    most_frequent = F.min(struct(-col("support"), "lat", "lon", "support")).alias(
        "best"
    )
    points = point_counts.groupBy("address").agg(most_frequent)
    points = points.select("address", "best.lat", "best.lon", "best.support")

    imputed = lookup_join(missing_coords, points, ["address"], "left").fillna(
        0, ["support"]
    )
    return imputed.select("dr_no", "address", "lat", "lon", "support")
