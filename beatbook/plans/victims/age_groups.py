"""Counting the victims of aggravated assault per age group.

The jobs differ in what becomes of an age that is filled in but is no integer, such as ``n/a``:
it joins the last group, forms a group of its own or is dropped.
"""

import bisect
import re
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from beatbook.functions.labels import bucketize
from beatbook.functions.numbers import to_integer
from beatbook.functions.text import format_row
from beatbook.operators.aggregates import count_by, sums
from beatbook.operators.ranking import sort_by_measure
from beatbook.operators.rows import filter_contains, require_not_empty, require_not_null
from beatbook.operators.user_code import apply_scalar_udf
from beatbook.plans.definitions import with_report_day
from beatbook.sources.sinks import write_parquet, write_text
from beatbook.sources.tables import read_reports
from beatbook.workspace import materialize, resolve_run_folder

# Substring that identifies an aggravated assault in the offense description.
ASSAULT = "AGGRAVATED ASSAULT"
# Age bucket boundaries (inclusive lower bounds), with the published Greek and the English labels.
AGE_EDGES = (18, 25, 65)
GREEK_LABELS = ("Παιδιά", "Νεαροί ενήλικοι", "Ενήλικοι", "Ηλικιωμένοι")
ENGLISH_LABELS = ("child", "young_adult", "adult", "senior")

AgeRule = Callable[[str], str | None]


def age_group(labels: Sequence[str] = GREEK_LABELS) -> Column:
    """Bucket ``vict_age`` into age groups. Non-integers map to null and ages <= 0 to children."""
    return bucketize(to_integer("vict_age"), AGE_EDGES, labels)


def standard_age_rule(age: str) -> str | None:
    """Apply the :func:`age_group` logic in pure Python. Use as a template for custom rules."""
    match = re.fullmatch(r"\s*([+-]?)0*(\d{1,10})\s*", age, re.ASCII)
    if (
        match is None
        or not -(2**31) <= (parsed_age := int("".join(match.groups()))) < 2**31
    ):
        return None
    return GREEK_LABELS[bisect.bisect_right(AGE_EDGES, parsed_age)]


def filter_victims_by_offense(reports: DataFrame, offense: str = ASSAULT) -> DataFrame:
    """Return reports whose description contains ``offense`` and whose victim age is not null."""
    return require_not_null(
        filter_contains(reports, "crm_cd_desc", offense), "vict_age"
    )


def count_victims_by_age_group(
    reports: DataFrame,
    offense: str = ASSAULT,
    labels: Sequence[str] = GREEK_LABELS,
    invalid: Literal["null", "drop", "last"] = "null",
) -> DataFrame:
    """Count ``victims`` per ``age_group``, sorted by descending count.

    ``invalid`` controls how non-integer ages are handled.
    """
    if invalid not in ("null", "drop", "last"):
        raise ValueError(f"invalid must be 'null', 'drop' or 'last', not {invalid!r}")
    age_counts = _count_victims_by_age(reports, offense).withColumn(
        "age_group", age_group(labels)
    )
    if invalid == "drop":
        age_counts = require_not_null(age_counts, "age_group")
    elif invalid == "last":
        age_counts = age_counts.fillna(labels[-1], ["age_group"])
    return _sum_by_age_group(age_counts)


def _count_victims_by_age(reports: DataFrame, offense: str = ASSAULT) -> DataFrame:
    """Pre-aggregate victims by raw age string, so only a few hundred values need bucketing."""
    return count_by(
        filter_victims_by_offense(reports, offense), ["vict_age"], "victims"
    )


def _sum_by_age_group(age_counts: DataFrame) -> DataFrame:
    return sort_by_measure(
        age_counts.groupBy("age_group").agg(*sums("victims")), "victims", "age_group"
    )


def _read_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reports(spark, data_dir, "crm_cd_desc", "vict_age")


def plan_victim_report(
    spark: SparkSession, data_dir: str, offense: str = ASSAULT
) -> DataFrame:
    """Build the DataFrame for :func:`assault_victims_by_age_group` without writing it."""
    return count_victims_by_age_group(
        _read_ages(spark, data_dir), offense, invalid="last"
    )


def assault_victims_by_age_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    offense: str = ASSAULT,
) -> DataFrame:
    """Count aggravated-assault victims per age group and write the result as Parquet.

    Non-integer ages are assigned to the last group.
    """
    output_path = resolve_run_folder(
        spark, "assault_victims_by_age_group", output_dir, run_id
    )
    saved_counts = write_parquet(
        plan_victim_report(spark, data_dir, offense), output_path
    )
    return sort_by_measure(saved_counts, "victims", "age_group")


def assault_victims_in_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aggravated-assault victims using English labels, with invalid ages in a null group."""
    return count_victims_by_age_group(
        _read_ages(spark, data_dir), labels=ENGLISH_LABELS
    )


def assault_victims_custom_rule(
    spark: SparkSession, data_dir: str, rule: AgeRule = standard_age_rule
) -> DataFrame:
    """Count aggravated-assault victims using a Python function that maps age strings to labels.

    Ages for which ``rule`` returns None form a null group. The rule runs once per distinct age,
    not per report, and is never called with a null age.
    """
    age_counts = _count_victims_by_age(_read_ages(spark, data_dir))
    return _sum_by_age_group(
        apply_scalar_udf(age_counts, "vict_age", rule, "string", "age_group")
    )


def assault_victims_text_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write victim counts per age group as text lines like ``('Παιδιά', 120)``.

    Invalid ages are dropped. Fails if the run's output folder already exists.
    """
    counts = count_victims_by_age_group(_read_ages(spark, data_dir), invalid="drop")
    line = format_row("('%s', %d)", "age_group", "victims")
    report = materialize(counts.withColumn("line", line))
    write_text(
        report,
        resolve_run_folder(spark, "assault_victims_text_report", output_dir, run_id),
    )
    return report


def assault_age_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aggravated-assault victims per year and precinct, pivoted by age group.

    ``unknown_age`` counts null and invalid ages, so the columns sum to the total victim count.
    """
    labels = ("children", "young_adults", "adults", "seniors")
    reports = read_reports(
        spark, data_dir, "crm_cd_desc", "vict_age", "date_rptd", "area_name"
    )
    assaults = require_not_empty(
        filter_contains(reports, "crm_cd_desc", ASSAULT), "area_name"
    )
    victims = with_report_day(assaults).select(
        "year",
        col("area_name").alias("precinct"),
        coalesce(age_group(labels), lit("unknown_age")).alias("age_group"),
    )
    return victims.groupBy("year", "precinct").agg(
        *(
            count_if(col("age_group") == label).alias(label)
            for label in (*labels, "unknown_age")
        )
    )
