"""Equi-joins that stay balanced under key skew."""

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    upper,
    when,
    xxhash64,
)

from beatbook.operators.sizing import fits_broadcast, shuffle_partitions
from beatbook.workspace import materialize

LeftDrivenJoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Keys with this fraction of the rows are salted. Adaptive execution handles the remaining skew.
HOT_KEY_THRESHOLD = 0.01
MAX_SALTS = 256
# A task joins about this many rows of one key from each side.
TILE_SIDE = 250


def _row_hash(df: DataFrame) -> Column:
    """Hash only a row's values and partition id, so a retried task produces the same salts."""
    dtypes = enumerate(dtype for _, dtype in df.dtypes)
    hashable_cols = (
        df[index] for index, dtype in dtypes if not re.search("map<|variant", dtype)
    )
    return F.hash(spark_partition_id(), *hashable_cols)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: LeftDrivenJoinType = "inner",
    left_rows: str | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``left`` to spread it over many tasks.

    At most 1 / ``HOT_KEY_THRESHOLD`` keys are hot. Their left rows get one of several salts and
    their right rows are replicated for every salt. Detecting them scans the keys of ``left``,
    unless ``left_rows`` names a column of ``right`` that holds each key's row count in ``left``.
    """
    key_hash = xxhash64(*keys)
    if left_rows:
        top_keys = right.orderBy(desc(left_rows)).limit(round(1 / HOT_KEY_THRESHOLD))
        hot_keys = [hot_key for (hot_key,) in top_keys.select(key_hash).collect()]
    else:
        [(hot_keys,)] = (
            left.select(key_hash.alias("key"))
            .freqItems(["key"], HOT_KEY_THRESHOLD)
            .collect()
        )
    num_salts = when(
        key_hash.isin(hot_keys), min(shuffle_partitions(left), MAX_SALTS)
    ).otherwise(1)
    salted = left.withColumn("_salt", pmod(_row_hash(left), num_salts))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: LeftDrivenJoinType = "inner",
    stored: bool = False,
    fact_rows: str | None = None,
) -> DataFrame:
    """Join facts to a lookup table of unknown size. Null keys match nothing.

    The lookup is materialised and measured. A small one is broadcast to avoid shuffling the facts;
    a large one goes through :func:`salted_join`. Pass ``stored`` if the lookup is read directly
    from files or a checkpoint, to avoid keeping a second copy, and ``fact_rows`` if one of its
    columns holds the fact row count per key.
    """
    lookup = lookup if stored else materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, fact_rows)


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may have duplicates on both sides.

    A key's cost is the product of its two row counts, which adaptive execution cannot detect from
    the input size. Keys with many pairs are therefore split into tiles, which are distributed over
    a fixed number of partitions.
    """
    skewed_keys = tile_counts(left, right, [key], TILE_SIDE).filter(
        "_rows * _columns > 1"
    )
    if skewed_keys.isEmpty():
        return left.join(right, key)
    join_keys = [key, "_row", "_column"]
    left, right = (
        side.repartition(shuffle_partitions(side), *join_keys)
        for side in replicate_to_tiles(
            left, right, materialize(skewed_keys), [key], "left"
        )
    )
    return left.join(right.hint("merge"), join_keys).drop("_row", "_column")


def tile_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_side: int
) -> DataFrame:
    """Return the tile grid size, ``_rows`` by ``_columns``, for each key present on both sides.

    Tiles are sized for ``tile_side ** 2`` row pairs.
    """
    tagged = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    left_count = count_if("_left")
    right_count = count_if(~col("_left"))

    def count_splits(row_count: Column, other_count: Column) -> Column:
        return ceil(row_count / tile_side * least(other_count / tile_side, lit(1.0)))

    grid_dims = count_splits(left_count, right_count).alias("_rows"), count_splits(
        right_count, left_count
    ).alias("_columns")
    return tagged.groupBy(*keys).agg(*grid_dims).filter("_rows > 0")


def replicate_to_tiles(
    left: DataFrame,
    right: DataFrame,
    counts: DataFrame,
    keys: Sequence[str],
    how: LeftDrivenJoinType,
) -> tuple[DataFrame, DataFrame]:
    """Replicate rows so that each matching pair shares exactly one (``_row``, ``_column``) tile.

    ``counts`` is a materialised result of :func:`tile_counts`. With a left join, keys missing from
    it get a single tile.
    """

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_counts = lookup_join(df, counts, keys, how, stored=True).fillna(
            1, ["_rows", "_columns"]
        )
        replica_idx = explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(
            replica_col
        )
        salted = with_counts.withColumn(
            salt_col, pmod(_row_hash(with_counts), col(f"{salt_col}s"))
        )
        return salted.select(*df.columns, salt_col, replica_idx)

    return assign_tiles(left, "_row", "_column"), assign_tiles(right, "_column", "_row")


def join_ignore_case(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    how: LeftDrivenJoinType = "inner",
) -> DataFrame:
    """Run :func:`lookup_join` on upper-cased join keys. Whitespace remains significant."""
    upper_facts = facts.withColumn("_name", upper(fact_key))
    upper_lookup = lookup.withColumn("_name", upper(lookup_key))
    return lookup_join(upper_facts, upper_lookup, ["_name"], how).drop("_name")
