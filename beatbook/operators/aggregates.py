"""Aggregations that tolerate key skew by partially aggregating before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnull, struct, when

from beatbook.functions import ColumnLike
from beatbook.functions.numbers import percentage


def count_by(
    df: DataFrame, keys: Sequence[ColumnLike], count_col: str = "rows"
) -> DataFrame:
    """Count rows per key, including null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_col))


def conditional_counts(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    condition: ColumnLike,
    total: str = "total",
    matched: str = "matched",
) -> DataFrame:
    """Count all rows and those that meet ``condition`` per key, in one pass."""
    return df.groupBy(*keys).agg(
        F.count("*").alias(total), count_if(condition).alias(matched)
    )


def rate_by(
    df: DataFrame, keys: Sequence[ColumnLike], condition: ColumnLike, scale: int = 6
) -> DataFrame:
    """Return :func:`conditional_counts` with ``rate``, the matching percentage rounded half up."""
    counts = conditional_counts(df, keys, condition)
    return counts.withColumn("rate", percentage("matched", "total", scale))


def count_and_mean(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    value: ColumnLike,
    count: str = "rows",
    mean: str = "mean",
) -> DataFrame:
    """Return the total row count and the mean of the non-null values per key."""
    return df.groupBy(*keys).agg(F.count("*").alias(count), avg(value).alias(mean))


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def sum_if(condition: Column, value_col: str) -> Column:
    """Return an aggregate that sums ``value_col`` where ``condition`` holds, 0 if it never does."""
    return F.sum(when(condition, col(value_col)).otherwise(0))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return an aggregate for the mean of ``value_col`` weighted by ``weight_col``."""
    return F.sum(col(value_col) * col(weight_col)) / F.sum(weight_col)


def smallest_row(columns: Sequence[str]) -> Column:
    """Aggregate to a struct with ``columns`` of the row that sorts first by them, nulls last."""
    fields = [
        field for name in columns for field in (isnull(name).alias(f"no_{name}"), name)
    ]
    return F.min(struct(*fields))


def argmin_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` then the other columns, nulls last."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    min_rows = df.groupBy(*keys).agg(
        smallest_row([*order_by, *other_cols]).alias("_row")
    )
    return min_rows.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``, or an arbitrary one if omitted."""
    return (
        df.dropDuplicates(list(keys))
        if order_by is None
        else argmin_row(df, keys, order_by)
    )
