"""Run the standing reports under a single run id and resume interrupted runs."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from beatbook.operators.rows import union_by_name
from beatbook.plans.closure.ranking import plan_precinct_report
from beatbook.plans.income.per_person import plan_income_report
from beatbook.plans.victims.age_groups import plan_victim_report
from beatbook.plans.weapons.by_division import plan_weapon_report
from beatbook.sources.files import is_write_complete
from beatbook.sources.sinks import write_parquet
from beatbook.workspace import resolve_run_folder, run_concurrently


class StandingReport(NamedTuple):
    """A report's plan builder and the column summed for its control total."""

    plan: Callable[[SparkSession, str], DataFrame]
    measure: str


STANDING_REPORTS = {
    "assault_victims_by_age_group": StandingReport(plan_victim_report, "victims"),
    "top_precincts_by_closure": StandingReport(
        plan_precinct_report, "closed_case_rate"
    ),
    "income_per_person": StandingReport(plan_income_report, "income_per_person"),
    "weapon_incidents_by_division": StandingReport(plan_weapon_report, "incidents"),
}


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    reports: Sequence[str] = tuple(STANDING_REPORTS),
) -> DataFrame:
    """Write the standing reports to ``<report>_<run id>`` and return their control totals.

    All plans are built first, so a missing table or column fails the run before any write.
    Rerunning with the same id reuses completed reports and recomputes the rest.
    """
    names = list(dict.fromkeys(reports))
    if not names or not set(names) <= set(STANDING_REPORTS):
        raise ValueError(
            f"reports must be some of {list(STANDING_REPORTS)}, not {names}"
        )

    def build_plan(name: str) -> DataFrame:
        return STANDING_REPORTS[name].plan(spark, data_dir)

    plans = dict(zip(names, run_concurrently(spark, build_plan, names)))

    def write_and_summarize(name: str) -> DataFrame:
        folder = resolve_run_folder(spark, name, output_dir, run_id)
        is_complete = is_write_complete(spark, folder)
        report_df = (
            spark.read.parquet(folder)
            if is_complete
            else write_parquet(plans[name], folder)
        )
        control_total = F.sum(STANDING_REPORTS[name].measure).cast("double")
        return report_df.agg(
            lit(name).alias("report"),
            count("*").alias("result_rows"),
            coalesce(control_total, lit(0.0)).alias("measure_total"),
        )

    return union_by_name(*run_concurrently(spark, write_and_summarize, names))
