"""Input profiling: missing values, inferred types, duplicates and drift between extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    try_divide,
    when,
)

from beatbook.functions import quoted_col
from beatbook.functions.numbers import to_integer, to_number
from beatbook.functions.text import is_blank
from beatbook.operators.aggregates import count_by, sum_if, sums
from beatbook.operators.joins import lookup_join
from beatbook.operators.rows import require_not_null, union_by_name
from beatbook.sources.schemas import (
    EARLY_EXTRACT,
    REPORT_COLUMNS,
    REPORT_DETAILS,
    SOURCE_HEADERS,
)
from beatbook.sources.tables import read_reports, read_table
from beatbook.workspace import materialize


def _unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per value, plus a zero-count row per column so empty tables appear too."""
    values = df.unpivot(
        [], [quoted_col(column) for column in df.columns], "column_name", "value"
    )
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("rows")
    )
    unpivoted = values.withColumn("rows", lit(1)).unionByName(
        placeholders, allowMissingColumns=True
    )
    return unpivoted.withColumn("table_name", lit(table_name))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile all-string tables, pre-aggregating so each distinct value is checked only once."""
    unpivoted = union_by_name(
        *(_unpivot_table(name, table) for name, table in tables.items())
    )
    value_counts = unpivoted.groupBy("table_name", "column_name", "value").agg(
        *sums("rows")
    )
    profile = value_counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_if(isnull("value"), "rows").alias("null_values"),
        sum_if(isnotnull("value") & is_blank("value"), "rows").alias("blank_values"),
        count("value").alias("distinct_values"),
        sum_if(isnotnull(to_number("value")), "rows").alias("number_values"),
        sum_if(isnotnull(to_integer("value")), "rows").alias("integer_values"),
        F.max(length("value")).alias("max_length"),
    )
    populated_count = col("row_count") - col("null_values") - col("blank_values")
    inferred_type = (
        when(populated_count == 0, "string")
        .when(col("integer_values") == populated_count, "int")
        .when(col("number_values") == populated_count, "double")
        .otherwise("string")
    )
    return profile.withColumn("inferred_type", inferred_type)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each CSV source column: missing values, cardinality, length and inferred type."""
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in SOURCE_HEADERS}
    )


def conflicting_report_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate report numbers and the columns in which their rows differ.

    Duplicate keys are found from ``dr_no`` alone first, so only their rows are compared in full.
    """
    reports = read_reports(spark, data_dir, "source_table", *REPORT_COLUMNS)
    reports = require_not_null(reports, "dr_no")
    duplicate_keys = count_by(reports, ["dr_no"]).filter("rows > 1").select("dr_no")
    versions = (
        lookup_join(reports, duplicate_keys, ["dr_no"], "left_semi")
        .groupBy(*REPORT_COLUMNS)
        .agg(
            count("*").alias("copies"),
            count_if(col("source_table") == EARLY_EXTRACT).alias("early"),
        )
    )

    def name_if_differing(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    differing_columns = array_compact(array(*map(name_if_differing, REPORT_DETAILS)))
    return versions.groupBy("dr_no").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.sum("early").between(1, F.sum("copies") - 1).alias("in_both_extracts"),
        differing_columns.alias("differing_columns"),
    )


def offense_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offense's share of the two extracts to detect drift before combining them.

    A ``share_ratio`` far from 1 suggests a renamed offense or a change in recording practice.
    """
    reports = read_reports(spark, data_dir, "source_table", "crm_cd_desc")
    is_early = col("source_table") == EARLY_EXTRACT
    counts = materialize(
        reports.groupBy(coalesce("crm_cd_desc", lit("")).alias("offense")).agg(
            count_if(is_early).alias("early_reports"),
            count_if(~is_early).alias("late_reports"),
        )
    )
    [(early_total, late_total)] = counts.agg(
        *sums("early_reports", "late_reports")
    ).collect()
    shares = counts.withColumns(
        {
            "early_share": try_divide("early_reports", lit(early_total)),
            "late_share": try_divide("late_reports", lit(late_total)),
        }
    )
    return shares.withColumn("share_ratio", try_divide("late_share", "early_share"))
