"""Crime series detection by linking reports on offense, MO codes, location and date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    count,
    explode,
    floor,
    lit,
    size,
    sort_array,
)

from beatbook.functions.sets import apply_subset_mask, subset_masks
from beatbook.functions.text import split_tokens
from beatbook.operators.aggregates import count_by
from beatbook.operators.cohorts import fingerprint, merge_duplicate_members
from beatbook.operators.components import connected_components
from beatbook.operators.joins import lookup_join
from beatbook.operators.proximity import Grid, SpatiotemporalWindow
from beatbook.operators.rows import with_columns_no_pushdown, union_by_name
from beatbook.plans.linkage.occurrences import OCCURRENCE_COLUMNS, to_occurrences
from beatbook.sources.tables import read_reports
from beatbook.workspace import materialize

# Minimum number of codes two reports must share to be linked.
SHARED_CODES = 3
# Up to this block size, pairwise comparison is cheaper than enumerating code combinations.
CROWDED_BLOCK = 256
# Code arrays longer than this have too many combinations to enumerate.
_LONGEST_LISTED = 12


def crime_series(
    spark: SparkSession, data_dir: str, km: float = 0.5, days: int = 10
) -> DataFrame:
    """Group reports into probable crime series by offense, MO codes, location and date.

    Two reports are linked if they have rows with the same offense and at least three shared codes
    within ``km`` and ``days`` of each other. Each connected component is a series, identified by
    its smallest ``dr_no``.
    """
    reports_df = read_reports(spark, data_dir, *OCCURRENCE_COLUMNS, "mocodes")
    with_codes_df = with_columns_no_pushdown(
        reports_df, codes=sort_array(array_distinct(split_tokens("mocodes")))
    )
    events_df = to_occurrences(
        with_codes_df.filter(size("codes") >= SHARED_CODES), "codes"
    )
    components_df = materialize(
        connected_components(_build_series_edges(materialize(events_df), km, days))
    )
    series_df = components_df.groupBy("component").agg(
        F.min("node").alias("series_id"), count("*").alias("series_size")
    )
    members_df = lookup_join(components_df, series_df, ["component"])
    return members_df.select(col("node").alias("dr_no"), "series_id", "series_size")


def _build_series_edges(events_df: DataFrame, km: float, days: int) -> DataFrame:
    """Build enough edges to connect every series, avoiding all-pairs comparison in dense blocks.

    Events in sparse blocks or with very long code arrays are compared with all their neighbors.
    The remaining events are joined to each other on their code combinations.
    """
    before = SpatiotemporalWindow(km, -days, 0)
    after = SpatiotemporalWindow(km, 0, days)
    blocked_df = events_df.withColumn("block", before.block(["offense"]))
    dense_blocks_df = materialize(
        count_by(blocked_df, ["block"]).filter(col("rows") > CROWDED_BLOCK)
    )
    if dense_blocks_df.isEmpty():
        return _build_pairwise_edges(events_df, events_df, before)

    flagged_df = lookup_join(
        blocked_df, dense_blocks_df, ["block"], "left", stored=True
    )
    sparse_df = flagged_df.filter("rows IS NULL").select(*events_df.columns)
    dense_df = flagged_df.filter("rows IS NOT NULL").select(*events_df.columns)
    dense_df, duplicate_edges_df = merge_duplicate_members(
        dense_df, "dr_no", dense_df.drop("dr_no").columns
    )
    is_enumerable = size("codes") <= _LONGEST_LISTED
    pairwise_df = sparse_df.unionByName(dense_df.filter(~is_enumerable))
    enumerable_df = dense_df.filter(is_enumerable)
    return union_by_name(
        duplicate_edges_df,
        _build_pairwise_edges(
            pairwise_df, pairwise_df.unionByName(enumerable_df), before
        ),
        _build_pairwise_edges(pairwise_df, enumerable_df, after),
        _build_code_combination_edges(enumerable_df, before),
    )


def _build_pairwise_edges(
    events_df: DataFrame, others: DataFrame, window: SpatiotemporalWindow
) -> DataFrame:
    shares_enough_codes = size(array_intersect("codes", "other_codes")) >= SHARED_CODES
    pairs_df = window.pairs(events_df, others, ["offense"]).filter(
        _is_different_report() & shares_enough_codes
    )
    return pairs_df.select("dr_no", "other_dr_no")


def _build_code_combination_edges(
    events_df: DataFrame, before: SpatiotemporalWindow
) -> DataFrame:
    """Link events on the join key ``clue``, a hash of the offense and one code combination."""
    masks = subset_masks("codes", _LONGEST_LISTED, lambda _: [SHARED_CODES])
    masked_df = events_df.withColumn("mask", explode(masks))
    combinations_df = with_columns_no_pushdown(
        masked_df, codes=apply_subset_mask("codes", "mask")
    )
    join_key = fingerprint(["offense", "codes"]).alias("clue")
    # Cells and periods are small enough that all their events with the same key are linked and can
    # share one dr_no. This deduplicates events at the same point and edges between two cells.
    cell = Grid(0.49 * before.km).cell("lat", "lon")
    period = floor(col("day") / (1 - before.first_day)).alias("period")
    keyed_df = materialize(
        combinations_df.select("dr_no", join_key, "day", "lat", "lon", *cell, period)
    )
    points_df, intra_cell_edges_df = merge_duplicate_members(
        keyed_df, "dr_no", ["clue", "band", "column", "period"]
    )
    points_df = points_df.drop("band", "column", "period")
    sparse_df, dense_df = before.split_dense(points_df, ["clue"]) or (points_df, None)
    edges_df = before.pairs(points_df, sparse_df, ["clue"]).select(
        "dr_no", "other_dr_no"
    )
    if dense_df is not None:
        # Only the existence of an in-range point in a cell matters, not which points match.
        cells_df = dense_df.withColumns({"group": col("dr_no"), "weight": lit(1)})
        edges_df = edges_df.union(
            before.tallies(points_df, cells_df, ["clue"]).select("dr_no", "group")
        )
    return (
        edges_df.filter(_is_different_report())
        .distinct()
        .unionByName(intra_cell_edges_df)
    )


def _is_different_report() -> Column:
    return col("dr_no") != col("other_dr_no")
