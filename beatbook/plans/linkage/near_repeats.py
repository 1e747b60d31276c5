"""Near-repeat detection: reports that closely follow a nearby report of the same offense."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from beatbook.operators.aggregates import count_by
from beatbook.operators.cohorts import assign_cohorts
from beatbook.operators.joins import lookup_join
from beatbook.operators.proximity import SpatiotemporalWindow
from beatbook.plans.linkage.occurrences import OCCURRENCE_COLUMNS, to_occurrences
from beatbook.sources.tables import read_reports
from beatbook.workspace import materialize


def near_repeat_reports(
    spark: SparkSession, data_dir: str, km: float = 0.25, days: int = 14
) -> DataFrame:
    """Find reports preceded by others of the same offense within ``km`` and ``days``.

    ``forerunners`` counts the distinct other reports from one to ``days`` days earlier. Reports
    with identical occurrences are matched as a single cohort, regardless of its size, and dense
    areas are counted by bounding box instead of pairwise.
    """
    reports_df = read_reports(spark, data_dir, *OCCURRENCE_COLUMNS)
    occurrences_df = assign_cohorts(to_occurrences(reports_df).distinct(), "dr_no")
    point_keys = ["offense", "day", "lat", "lon", "cohort", "several"]
    points_df = materialize(count_by(occurrences_df, point_keys, "members"))

    neighbor_stats_df = (
        _count_prior_neighbors(points_df, SpatiotemporalWindow(km, -days, -1))
        .groupBy("cohort", "recurring")
        .agg(
            F.sum("others").alias("all_others"),
            F.max("others").alias("others"),
            F.min(col("day") - col("other_day")).alias("gap"),
            F.min("distance_km").alias("km"),
        )
    )
    distinct_neighbors = when(isnull("recurring"), col("all_others")).otherwise(
        col("others")
    )
    near_repeats_df = neighbor_stats_df.groupBy("cohort").agg(
        F.sum(distinct_neighbors).alias("forerunners"),
        F.min("gap").alias("shortest_gap_days"),
        F.min("km").alias("nearest_km"),
    )
    members_df = lookup_join(
        occurrences_df.select("dr_no", "cohort"), near_repeats_df, ["cohort"]
    )
    return members_df.drop("cohort").distinct()


def _count_prior_neighbors(
    points_df: DataFrame, window: SpatiotemporalWindow
) -> DataFrame:
    """Return partial counts (``others``) of the earlier reports in each point's window."""
    if (
        split := window.split_dense(points_df.filter("NOT several"), ["offense"])
    ) is None:
        return _join_prior_neighbors(points_df, points_df, window)
    (sparse_df, dense_df), multi_point_df = split, points_df.filter("several")
    weighted_df = dense_df.withColumns({"group": lit(0), "weight": col("members")})
    dense_weights_df = window.tallies(
        points_df.filter("NOT several"), weighted_df, ["offense"]
    )
    pairs_df = _join_prior_neighbors(
        points_df, sparse_df.union(multi_point_df), window
    ).union(_join_prior_neighbors(multi_point_df, dense_df, window))
    dense_counts_df = dense_weights_df.withColumnRenamed("weight", "others")
    return pairs_df.unionByName(dense_counts_df, allowMissingColumns=True)


def _join_prior_neighbors(
    points_df: DataFrame, candidates_df: DataFrame, window: SpatiotemporalWindow
) -> DataFrame:
    self_match_count = (col("cohort") == col("other_cohort")).cast("int")
    # Two single-point cohorts match at most once, so their counts can be summed before the shuffle.
    # Other cohorts can match repeatedly and are grouped separately to avoid double counting.
    dedup_key = when(col("several") | col("other_several"), col("other_cohort"))
    new_columns = {
        "others": col("other_members") - self_match_count,
        "recurring": dedup_key,
    }
    return (
        window.pairs(points_df, candidates_df, ["offense"])
        .withColumns(new_columns)
        .filter("others > 0")
    )
