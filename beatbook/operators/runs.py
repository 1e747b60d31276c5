"""Gaps and islands: collapse consecutive rows with the same value, for keys of any row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
)

from beatbook.operators.ordering import sort_into_slices


def collapse_runs(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each maximal run of a key's consecutive rows with equal ``value_col`` into one row.

    Returns the key, ``run_no``, the value, ``start`` (the run's first value of ``order_by[0]``),
    ``end`` (the next run's start) and ``rows``. Key and value must not be null, and ``order_by``
    must be unique within a key.

    A key may span many slices (range partitions). Runs are first detected within each slice. A
    window over one summary row per key and slice then numbers the runs, so that those crossing a
    slice boundary can be merged.
    """
    partial_runs = _runs_within_slices(
        sort_into_slices(df, [key, *order_by]), key, order_by, value_col
    )
    slice_summaries = partial_runs.groupBy("slice", key).agg(
        count("*").alias("pieces"),
        F.min("start").alias("first_start"),
        min_by(value_col, "piece_no").alias("first_value"),
        max_by(value_col, "piece_no").alias("last_value"),
    )
    slice_window = Window.partitionBy(key).orderBy("slice")
    continues_run = (
        col("first_value").eqNullSafe(lag("last_value").over(slice_window)).cast("int")
    )
    boundaries = slice_summaries.withColumn(
        "new_runs", col("pieces") - continues_run
    ).select(
        "slice",
        key,
        (F.sum("new_runs").over(slice_window) - col("pieces")).alias("runs_before"),
        lead("first_start").over(slice_window).alias("next_start"),
    )
    run_no = (col("runs_before") + col("piece_no")).cast("int").alias("run_no")
    return (
        partial_runs.join(boundaries.hint("merge"), ["slice", key])
        .groupBy(key, run_no, value_col)
        .agg(
            F.min("start").alias("start"),
            max_by(coalesce("end", "next_start"), "slice").alias("end"),
            F.sum("rows").alias("rows"),
        )
    )


def _runs_within_slices(
    sliced: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    row_window = Window.partitionBy("slice", key).orderBy(*order_by)
    is_run_start = ~col(value_col).eqNullSafe(lag(value_col).over(row_window))
    numbered = sliced.withColumn("opens", is_run_start).withColumn(
        "piece_no", count_if("opens").over(row_window)
    )
    partial_runs = numbered.groupBy("slice", key, "piece_no", value_col).agg(
        F.min(order_by[0]).alias("start"), count("*").alias("rows")
    )
    next_start = lead("start").over(
        Window.partitionBy("slice", key).orderBy("piece_no")
    )
    return partial_runs.withColumn("end", next_start)
