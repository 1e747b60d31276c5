"""Distributed row numbers and running totals.

A plain window sends a whole window partition to one task. These operators instead range-partition
the rows into slices of about equal size, process each slice independently, and add one offset per
slice to account for the preceding slices.
"""

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from beatbook.functions import ColumnLike
from beatbook.operators.sizing import shuffle_partitions
from beatbook.workspace import materialize

# Spark numbers part files with five digits, so more slices would not sort correctly by file name.
MOST_SLICES = 100_000
# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def sort_into_slices(df: DataFrame, order_by: Sequence[ColumnLike]) -> DataFrame:
    """Sort ``df`` and add ``slice``, each row's range partition ID, which follows the sort order.

    Spark samples the range bounds, so the result is materialized to keep them fixed.
    """
    if shuffle_partitions(df) > MOST_SLICES:
        sorted_df = df.repartitionByRange(MOST_SLICES, *order_by).sortWithinPartitions(
            *order_by
        )
    else:
        sorted_df = df.orderBy(*order_by)
    return materialize(sorted_df.withColumn("slice", spark_partition_id()))


def with_position(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers from 1. Output partitions and rows follow that order."""
    # Tied rows would skew one slice; the source partition ID as a tie-breaker lets them be split.
    with_partition_id = df.withColumn("_origin", spark_partition_id())
    sliced = sort_into_slices(with_partition_id, [*order_by, "_origin"]).withColumns(
        {"_place": monotonically_increasing_id() % 2**_ROW_OFFSET_BITS, "_one": lit(1)}
    )
    position = col("_carry") + col("_place") + 1
    return _with_slice_offset(sliced, [], "_one").select(
        position.alias(output_col), *df.columns
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    weight_col: str,
    output_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of the integer ``weight_col`` per partition, excluding the current row.

    ``order_by`` must be unique within a partition, and partition keys must not be null.
    """
    sliced = sort_into_slices(df, [*partition_by, *order_by])
    preceding_rows = _preceding_rows_window(["slice", *partition_by], order_by)
    total = col("_carry") + coalesce(F.sum(weight_col).over(preceding_rows), lit(0))
    return _with_slice_offset(sliced, partition_by, weight_col).select(
        *df.columns, total.alias(output_col)
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_slice_offset(
    sliced: DataFrame, partition_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add the offset ``_carry``: the total weight of a row's window partition in earlier slices.

    Only one window partition can continue from the previous slice, so there is at most one offset
    per slice regardless of the row count. This bounds the data collected and broadcast here.
    """
    keys = ["slice", *partition_by]
    totals = sliced.groupBy(*keys).agg(F.sum(weight_col).alias("total"))
    if partition_by:
        offset = F.sum("total").over(_preceding_rows_window(partition_by, ["slice"]))
        offsets = totals.select(*keys, offset.alias("_carry")).dropna(subset="_carry")
    else:
        slices = totals.toArrow().sort_by("slice")
        prefix_sums = list(
            itertools.accumulate(slices["total"].to_pylist(), initial=0)
        )[:-1]
        offsets = sliced.sparkSession.createDataFrame(
            pa.table(
                {"slice": slices["slice"], "_carry": pa.array(prefix_sums, pa.int64())}
            )
        )
    return sliced.join(broadcast(offsets), keys, "left").fillna(0, ["_carry"])
