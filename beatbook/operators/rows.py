"""Unions, derived columns and row filters. None of these operators shuffles."""

import functools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnan,
    isnotnull,
    lit,
    lower,
    struct,
)

from beatbook.functions.text import split_tokens


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union any number of DataFrames by column name, keeping duplicates."""
    return functools.reduce(lambda left, right: left.unionByName(right), dfs)


def with_columns_no_pushdown(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown for later filters on them.

    After ``withColumns`` Spark would inline each expression into every predicate that references
    its column, parsing a coordinate up to five times. Passing the values through a one-row
    generator evaluates them once; predicates on other columns are still pushed down to the scan.
    """
    passthrough_cols = [name for name in df.columns if name not in expressions]
    return df.withColumns(expressions).select(
        *passthrough_cols, inline(array(struct(*expressions)))
    )


def explode_tokens(
    df: DataFrame, column: str, output_col: str, separator: str = " "
) -> DataFrame:
    """Split ``column`` and return one row per non-empty token, stored in ``output_col``."""
    return df.withColumn(output_col, explode(split_tokens(column, separator)))


def _require(
    df: DataFrame, columns: Sequence[str], predicate: Callable[[Column], Column]
) -> DataFrame:
    return df.filter(
        functools.reduce(operator.and_, (predicate(col(name)) for name in columns))
    )


def require_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null."""
    return _require(df, columns, isnotnull)


def require_not_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null, non-empty strings."""
    return _require(df, columns, lambda text: text != "")


def require_positive(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are positive. Excludes NaN, which Spark orders above zero."""
    return _require(df, columns, lambda value: (value > 0) & ~isnan(value))


def require_nonzero(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null and nonzero. Negative values are kept."""
    return _require(df, columns, lambda value: value != 0)


def filter_contains(df: DataFrame, column: str, substring: str) -> DataFrame:
    """Keep rows where ``column`` contains the literal ``substring`` (case-sensitive)."""
    return df.filter(col(column).contains(substring))


def filter_any_keyword(
    df: DataFrame, column: str, keywords: Sequence[str]
) -> DataFrame:
    """Keep rows where ``column`` contains any keyword (case-insensitive), even inside a word."""
    conditions = (lower(column).contains(keyword.lower()) for keyword in keywords)
    return df.filter(functools.reduce(operator.or_, conditions, lit(False)))
