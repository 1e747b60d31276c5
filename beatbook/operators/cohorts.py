"""Grouping identical members into cohorts to avoid pairwise comparison of duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from beatbook.operators.joins import lookup_join
from beatbook.workspace import materialize


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash the columns to 128 bits. The collision probability for 10^13 rows is below 10^-12."""
    values = [part for name in columns for part in (isnull(name), name)]
    return struct(
        xxhash64(*values).alias("high"), xxhash64(lit(1), *values).alias("low")
    )


def assign_cohorts(df: DataFrame, member_col: str) -> DataFrame:
    """Group the members whose sets of rows are identical apart from ``member_col``.

    Rows of ``df`` must be distinct. Adds ``traits`` (the row's fingerprint), ``cohort`` and
    ``several``, which is true if the member has more than one row. For single-row members, the
    great majority, ``cohort`` equals ``traits``.
    """
    df = materialize(df).withColumn("traits", fingerprint(df.drop(member_col).columns))
    cohort_hash = struct(
        *(bit_xor(f"traits.{half}").alias(half) for half in ("high", "low"))
    )
    members = df.groupBy(member_col).agg(
        cohort_hash.alias("cohort"), count("*").alias("rows")
    )
    tagged = lookup_join(
        df, members.filter("rows > 1").drop("rows"), [member_col], "left"
    )
    return tagged.withColumns(
        {"several": isnotnull("cohort"), "cohort": coalesce("cohort", "traits")}
    )


def merge_duplicate_members(
    df: DataFrame, member_col: str, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign rows with equal, non-null ``keys`` their smallest ``member_col``, then deduplicate.

    Also returns the mapping from each replaced id (``member_col``) to its canonical id
    (``other_<member_col>``).
    """
    canonical_col = f"other_{member_col}"
    groups = df.groupBy(*keys).agg(
        F.min(member_col).alias(canonical_col), F.max(member_col).alias("_last")
    )
    duplicate_groups = groups.filter(col(canonical_col) != col("_last")).drop("_last")
    joined = lookup_join(df, duplicate_groups, keys, "left")
    merged = (
        joined.withColumn(member_col, coalesce(canonical_col, member_col))
        .select(*df.columns)
        .distinct()
    )
    return materialize(merged), joined.select(member_col, canonical_col).filter(
        col(member_col) != col(canonical_col)
    )
