"""Ranking and sorting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from beatbook.functions import ColumnLike


def with_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    output_col: str = "rank",
) -> DataFrame:
    """Number each partition's rows from 1; ties get different numbers.

    One task sorts a whole partition, so this is meant for aggregated rows. For raw rows use
    :func:`top_k_per_group` or :mod:`beatbook.operators.ordering`.
    """
    return df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)),
    )


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    k: int = 3,
) -> DataFrame:
    """Return the first ``k`` rows of each partition with their ``rank``.

    Spark also applies the limit before the shuffle, so no task receives a large partition in full.
    """
    return with_row_number(df, partition_by, order_by).filter(col("rank") <= k)


def sort_by_measure(df: DataFrame, measure: str, tie_breaker: str) -> DataFrame:
    """Sort by ``measure`` descending, then by ``tie_breaker`` ascending, with nulls last."""
    return df.orderBy(desc(measure), asc_nulls_last(tie_breaker))
