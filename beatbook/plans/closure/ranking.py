"""Rank precincts by case closure rate within each year."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, isnull, upper, when

from beatbook.functions import ColumnLike
from beatbook.functions.numbers import Rounding, percentage
from beatbook.functions.text import format_row, strip_whitespace
from beatbook.operators.aggregates import conditional_counts
from beatbook.operators.ranking import with_row_number, top_k_per_group
from beatbook.operators.user_code import sql_over_views
from beatbook.plans.definitions import CASE_COLUMNS, OPEN_STATUSES, to_cases, read_cases
from beatbook.sources.sinks import restore_write_order, write_parquet, write_text
from beatbook.sources.tables import read_reports
from beatbook.workspace import materialize, resolve_run_folder

YEAR_AND_PRECINCT = ("year", "precinct")
TOTALS_SCHEMA = "year int, precinct string, cases bigint, closed_cases bigint"

# Spark SQL over the `cases` view. Integer division rounds the percentage half up to six decimals.
YEARLY_RANKING_SQL = """
SELECT *, row_number() OVER (PARTITION BY year ORDER BY closed_case_rate DESC, precinct) AS rank
FROM (
  SELECT *, ((closed_cases * 200000000BD + cases) DIV (2 * cases)) / 1e6 AS closed_case_rate
  FROM (
    SELECT year, precinct, count(*) AS cases, count_if(closed) AS closed_cases
    FROM cases
    GROUP BY year, precinct
  )
)
ORDER BY year, rank
"""


def closure_totals(
    cases: DataFrame, keys: Sequence[ColumnLike] = YEAR_AND_PRECINCT
) -> DataFrame:
    """Count ``cases`` and ``closed_cases`` per key. The totals are additive across inputs."""
    return conditional_counts(
        cases, keys, "closed", total="cases", matched="closed_cases"
    )


def with_closure_rate(totals: DataFrame, mode: Rounding = "half_up") -> DataFrame:
    """Add ``closed_case_rate``, the exact closed percentage rounded to six decimal places."""
    return totals.withColumn(
        "closed_case_rate", percentage("closed_cases", "cases", mode=mode)
    )


def _ranking_order() -> list[Column]:
    return [desc("closed_case_rate"), asc("precinct")]


def top_precincts(
    totals: DataFrame, k: int = 3, mode: Rounding = "half_up"
) -> DataFrame:
    """Return each year's top ``k`` precincts by rounded rate then name, sorted by year and rank."""
    top_k = top_k_per_group(
        with_closure_rate(totals, mode), ["year"], _ranking_order(), k
    )
    return top_k.select("year", "precinct", "closed_case_rate", "rank").orderBy(
        "year", "rank"
    )


def plan_precinct_report(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Build the DataFrame for :func:`top_precincts_by_closure` without writing it."""
    cases = to_cases(read_reports(spark, data_dir, *CASE_COLUMNS), open_statuses)
    return top_precincts(closure_totals(cases), k)


def top_precincts_by_closure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    k: int = 3,
    open_statuses: Sequence[str] = OPEN_STATUSES,
) -> DataFrame:
    """Find the precincts with the highest closure rate per year and write the report.

    Precinct names are not normalized and there is no minimum case count, so a rare misspelling
    can rank first; ``steadied_closure_ranking`` guards against that.
    """
    folder = resolve_run_folder(spark, "top_precincts_by_closure", output_dir, run_id)
    report = plan_precinct_report(spark, data_dir, k, open_statuses)
    return write_parquet(report, folder).orderBy("year", "rank")


def top_precincts_text_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write each year's top three precincts as tab-separated year, precinct, rate and rank.

    This report uses half-even rounding. Fails if the run folder already exists.
    """
    top_three = top_precincts(
        closure_totals(read_cases(spark, data_dir)), mode="half_even"
    )
    line = format_row(
        "%d\t%s\t%.6f\t%d", "year", "precinct", "closed_case_rate", "rank"
    )
    report = materialize(top_three.select("year", "rank", line.alias("line")))
    write_text(
        report,
        resolve_run_folder(spark, "top_precincts_text_report", output_dir, run_id),
    )
    return report


def closure_ranking_from_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    statement: str = YEARLY_RANKING_SQL,
) -> DataFrame:
    """Run user-supplied SQL over the cases and write the result. Defaults to the full ranking.

    The ``cases`` view has the report columns plus ``reported_on``, ``year``, ``precinct`` and
    ``closed``. Both the output files and the returned rows preserve the query's sort order.
    """
    result = sql_over_views(
        spark, statement, cases=to_cases(read_reports(spark, data_dir))
    )
    folder = resolve_run_folder(spark, "closure_ranking_from_sql", output_dir, run_id)
    return restore_write_order(write_parquet(result, folder))


def closure_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each precinct's closure rate and rank with the previous calendar year.

    ``top_three_streak`` counts consecutive years ranked in the top three, ending at the row's year.
    """
    rates = with_closure_rate(closure_totals(read_cases(spark, data_dir)))
    ranked = with_row_number(rates, ["year"], _ranking_order())
    precinct_window = Window.partitionBy("precinct").orderBy("year")
    previous_year_window = precinct_window.rangeBetween(-1, -1)
    year_over_year = ranked.select(
        "year",
        "precinct",
        "closed_case_rate",
        "rank",
        F.max("closed_case_rate").over(previous_year_window).alias("previous_rate"),
        F.max("rank").over(previous_year_window).alias("previous_rank"),
    )
    was_outside_top_three = isnull("previous_rank") | (col("previous_rank") > 3)
    streak_start_year = F.max(when(was_outside_top_three, col("year"))).over(
        precinct_window
    )
    streak = when(col("rank") <= 3, col("year") - streak_start_year + 1).otherwise(0)
    return year_over_year.withColumn("top_three_streak", streak)


def steadied_closure_ranking(
    spark: SparkSession, data_dir: str, prior_cases: int = 100
) -> DataFrame:
    """Rank each year's precincts by a smoothed closure rate that is robust to small samples.

    Precinct names are trimmed and uppercased. Bayesian smoothing adds ``prior_cases``
    pseudo-counts at the citywide rate to each precinct, shrinking small ones toward that rate.
    """
    precinct = upper(strip_whitespace("precinct")).alias("precinct")
    totals = with_closure_rate(
        closure_totals(read_cases(spark, data_dir), ["year", precinct])
    )
    year_window = Window.partitionBy("year")
    citywide_share = F.sum("closed_cases").over(year_window) / F.sum("cases").over(
        year_window
    )
    smoothed_share = (col("closed_cases") + citywide_share * prior_cases) / (
        col("cases") + prior_cases
    )
    smoothed_rates = totals.withColumn("steadied_rate", smoothed_share * 100)
    return with_row_number(
        smoothed_rates, ["year"], [desc("steadied_rate"), "precinct"]
    )
