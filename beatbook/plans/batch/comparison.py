"""Compare published measures between two stored report runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, isnull, lit, when

from beatbook.operators.rows import union_by_name
from beatbook.plans.changes.merging import merge_report_feed
from beatbook.plans.closure.ranking import closure_totals, top_precincts
from beatbook.plans.definitions import to_cases, read_stations
from beatbook.plans.victims.age_groups import count_victims_by_age_group
from beatbook.plans.weapons.by_division import (
    compute_division_distances,
    get_weapon_incidents,
)
from beatbook.sources.files import is_write_complete
from beatbook.sources.sinks import write_parquet
from beatbook.sources.tables import MissingInputError, read_codebook, read_reports
from beatbook.workspace import (
    resolve_run_folder,
    run_concurrently,
    resolve_table_folder,
)

# Maps each report to its (key columns, measure columns).
_REPORT_LAYOUTS = {
    "assault_victims_by_age_group": (["age_group"], ["victims"]),
    "top_precincts_by_closure": (["year", "precinct"], ["closed_case_rate", "rank"]),
    "weapon_incidents_by_division": (
        ["division"],
        ["incidents", "average_distance_km"],
    ),
}
# Relative tolerance for equality, since floating-point sums depend on summation order.
_TOLERANCE = 1e-9


def compare_stored_runs(
    spark: SparkSession, output_dir: str, before: str, after: str
) -> DataFrame:
    """Compare each measure in the stored crime reports of two run ids.

    A measure's ``outcome`` is added, removed, same or changed. The reports are not recomputed.
    """

    def read_run_measures(run_id: str, side: str) -> DataFrame:
        report_dfs = (
            _read_report_measures(spark, report, output_dir, run_id)
            for report in _REPORT_LAYOUTS
        )
        measures = union_by_name(*report_dfs).withColumnRenamed(
            "value", f"{side}_value"
        )
        return measures.withColumn(side, lit(True))

    old = col("before_value")
    new = col("after_value")
    within_tolerance = F.abs(old - new) <= _TOLERANCE * greatest(F.abs(old), F.abs(new))
    outcome = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(old.eqNullSafe(new) | within_tolerance, "same")
        .otherwise("changed")
    )
    join_keys = ["report", "item", "measure"]
    joined = read_run_measures(before, "before").join(
        read_run_measures(after, "after"), join_keys, "full"
    )
    return joined.select(*join_keys, old, new, outcome.alias("outcome"))


def compare_report_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: str = "extracts",
    after: str = "corrected",
) -> DataFrame:
    """Run the crime reports before and after applying the change feed, and compare the results."""
    if before == after:
        raise ValueError("the two runs need different ids")
    output_dir = output_dir or resolve_table_folder(spark, "compared_runs")
    run_inputs = {
        before: read_reports(spark, data_dir),
        after: merge_report_feed(spark, data_dir, output_dir),
    }
    pending_writes = [
        (report_df, resolve_run_folder(spark, report_name, output_dir, run_id))
        for run_id, reports in run_inputs.items()
        for report_name, report_df in zip(
            _REPORT_LAYOUTS, _build_crime_reports(reports, data_dir)
        )
    ]
    run_concurrently(
        spark, lambda write_args: write_parquet(*write_args), pending_writes
    )
    return compare_stored_runs(spark, output_dir, before, after)


def _build_crime_reports(reports: DataFrame, data_dir: str) -> tuple[DataFrame, ...]:
    incidents = get_weapon_incidents(
        reports, read_codebook(reports.sparkSession, data_dir)
    )
    return (
        count_victims_by_age_group(reports, invalid="last"),
        top_precincts(closure_totals(to_cases(reports))),
        compute_division_distances(
            incidents, read_stations(reports.sparkSession, data_dir)
        ),
    )


def _read_report_measures(
    spark: SparkSession, report: str, output_dir: str, run_id: str
) -> DataFrame:
    folder, (key_cols, measure_cols) = (
        resolve_run_folder(spark, report, output_dir, run_id),
        _REPORT_LAYOUTS[report],
    )
    if not is_write_complete(spark, folder):
        raise MissingInputError(f"run {run_id} has no finished report at {folder}")
    wide_df = spark.read.parquet(folder).select(
        lit(report).alias("report"),
        concat_ws(" ", *key_cols).alias("item"),
        *(col(measure).cast("double") for measure in measure_cols),
    )
    return wide_df.unpivot(["report", "item"], measure_cols, "measure", "value")
