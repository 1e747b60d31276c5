"""Breakdowns of closed and open cases by offense, victim, weapon and case age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, try_divide

from beatbook.operators.aggregates import sum_if, sums
from beatbook.operators.joins import lookup_join
from beatbook.operators.rows import (
    with_columns_no_pushdown,
    require_not_empty,
    require_not_null,
)
from beatbook.plans.closure.ranking import closure_totals, with_closure_rate
from beatbook.plans.definitions import flag_weapons, is_closed, read_cases
from beatbook.plans.victims.age_groups import age_group, filter_victims_by_offense
from beatbook.sources.tables import read_codebook, read_reports
from beatbook.workspace import materialize


def closure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closure rates by year, precinct and offense, with all subtotals.

    Null marks a rolled-up dimension, so a missing offense becomes an empty string. Cases are
    pre-aggregated before the cube to avoid expanding each one into eight rows.
    """
    dimensions = ("year", "precinct", "offense")
    cases = read_cases(spark, data_dir, "crm_cd_desc")
    cases = cases.withColumn("offense", coalesce("crm_cd_desc", lit("")))
    cube = (
        closure_totals(cases, dimensions)
        .cube(*dimensions)
        .agg(*sums("cases", "closed_cases"))
    )
    return with_closure_rate(cube)


def case_mix_adjusted_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each precinct's observed closures with those expected from its offense mix.

    Expected closures use the citywide rate for each offense and year, so a ``closure_ratio``
    above one indicates better performance rather than an easier case mix.
    """
    # Wrap the offense in a struct to make the join key null-safe.
    offense = struct("crm_cd_desc").alias("offense")
    cases = read_cases(spark, data_dir, "crm_cd_desc")
    case_mix = materialize(closure_totals(cases, ["year", "precinct", offense]))
    citywide_rates = case_mix.groupBy("year", "offense").agg(
        (F.sum("closed_cases") / F.sum("cases")).alias("closed_share")
    )
    totals = (
        lookup_join(case_mix, citywide_rates, ["year", "offense"])
        .withColumn("expected_closed", col("cases") * col("closed_share"))
        .groupBy("year", "precinct")
        .agg(*sums("cases", "closed_cases", "expected_closed"))
    )
    return totals.withColumn(
        "closure_ratio", try_divide("closed_cases", "expected_closed")
    )


def closure_by_weapon_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare closure rates of aggravated assaults by victim age group and use of a weapon.

    Rows need an integer age and a status, but no date or area.
    """
    reports = read_reports(
        spark, data_dir, "crm_cd_desc", "vict_age", "status_desc", "mocodes"
    )
    assaults = with_columns_no_pushdown(
        require_not_empty(filter_victims_by_offense(reports), "status_desc"),
        age_group=age_group(),
    )
    cases = require_not_null(assaults, "age_group").withColumn("closed", is_closed())
    flagged = flag_weapons(cases, read_codebook(spark, data_dir))
    return with_closure_rate(closure_totals(flagged, ["age_group", "weapon"]))


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each precinct's open cases by days since they were reported.

    Ages are relative to the latest report date across all cases, so reruns are deterministic.
    """
    daily_totals = materialize(
        closure_totals(read_cases(spark, data_dir), ["precinct", "reported_on"])
    )
    as_of_date = daily_totals.agg(F.max("reported_on")).scalar()
    backlog = daily_totals.select(
        "precinct",
        "reported_on",
        (col("cases") - col("closed_cases")).alias("open_cases"),
        datediff(as_of_date, "reported_on").alias("age"),
    )
    age = col("age")
    return (
        backlog.filter("open_cases > 0")
        .groupBy("precinct")
        .agg(
            F.sum("open_cases").alias("open_cases"),
            sum_if(age <= 30, "open_cases").alias("up_to_30_days"),
            sum_if(age.between(31, 365), "open_cases").alias("up_to_365_days"),
            sum_if(age > 365, "open_cases").alias("older"),
            F.min("reported_on").alias("oldest_reported"),
        )
    )
