"""Audits for rows silently dropped or duplicated by joins in the standard reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    upper,
    when,
)

from beatbook.functions.dates import parse_report_date
from beatbook.functions.text import split_tokens
from beatbook.operators.aggregates import count_by
from beatbook.operators.spelling import find_closest_spelling
from beatbook.plans.definitions import with_area
from beatbook.plans.income.per_person import (
    parse_household_incomes,
    parse_household_sizes,
    read_census_and_income,
)
from beatbook.sources.tables import read_codebook, read_reports, read_table


def unmatched_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List areas with no matching station division and suggest the closest by edit distance.

    Reports from these areas are missing from every division-level result.
    """
    areas = count_by(
        with_area(read_reports(spark, data_dir, "area_name")), ["area"], "reports"
    )
    stations = read_table(spark, data_dir, "police_stations", "division")
    divisions = stations.select(upper("division").alias("word"))
    suggestions = find_closest_spelling(areas, "area", divisions)
    unmatched = suggestions.filter(~col("edit_distance").eqNullSafe(0))
    return unmatched.withColumnRenamed("word", "suggested_division")


def mo_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the codebook with the reports.

    A code is unknown if ``descriptions`` is 0, ambiguous if it is greater than 1, and unused if
    ``reports`` is 0.
    """
    reports = read_reports(spark, data_dir, "date_rptd", "mocodes")
    report_codes = reports.withColumn(
        "reported_on", parse_report_date("date_rptd")
    ).select(
        "reported_on", explode(array_distinct(split_tokens("mocodes"))).alias("code")
    )
    usage = report_codes.groupBy("code").agg(
        count("*").alias("reports"),
        F.min("reported_on").alias("first_reported"),
        F.max("reported_on").alias("last_reported"),
    )
    description_counts = count_by(
        read_codebook(spark, data_dir).distinct(), ["code"], "descriptions"
    )
    return description_counts.join(usage, "code", "full").fillna(
        0, ["descriptions", "reports"]
    )


def zip_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ZIP code's join outcome to explain missing or duplicate income report rows."""
    census, income = read_census_and_income(spark, data_dir)
    sizes = parse_household_sizes(census).withColumn("in_census", lit(True))
    incomes = parse_household_incomes(income).withColumn("in_income", lit(True))
    counts = (
        sizes.unionByName(incomes, allowMissingColumns=True)
        .groupBy("zip_code")
        .agg(
            count("in_census").alias("census_rows"),
            count("in_income").alias("income_rows"),
            count_if(col("size") > 0).alias("usable_census_rows"),
            count_if(col("income") > 0).alias("usable_income_rows"),
        )
    )
    outcome = (
        when(col("census_rows") == 0, "no_census")
        .when(col("income_rows") == 0, "no_income")
        .when(col("usable_census_rows") == 0, "bad_size")
        .when(col("usable_income_rows") == 0, "bad_income")
        .when(greatest("usable_census_rows", "usable_income_rows") > 1, "multiplied")
        .otherwise("ok")
    )
    return counts.withColumn("outcome", outcome)
