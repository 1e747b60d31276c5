"""Corpus table readers and helpers for passing input columns through an operator."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    crc32,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from beatbook.operators.joins import lookup_join
from beatbook.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_table(spark, data_dir, "documents")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary ``quality`` and ``toxic`` labels for the annotated subset of documents."""
    return read_table(spark, data_dir, "labels")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    return read_table(spark, data_dir, "benchmark", "item_id", "text")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def doc_join_key() -> Column:
    """Build ``doc``, a join key that works even if ids are null or shared by different texts."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def is_held_out() -> Column:
    """Flag the 20% holdout set, whose labels are never used in training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def pack_and_join(
    docs: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    how: Literal["left", "left_anti"] = "left",
) -> DataFrame:
    """Pack ``docs`` into a ``row`` struct and join ``key`` to the first column of ``lookup_df``."""
    key_name = lookup_df.columns[0]
    packed_df = docs.select(struct("*").alias("row"), key.alias(key_name))
    return lookup_join(packed_df, lookup_df, [key_name], how)


def unpack_with_text(
    joined_df: DataFrame, new_text: Column, *extra_cols: str
) -> DataFrame:
    """Unpack ``row`` and append ``extra_cols``.

    Where ``new_text`` is not null, it replaces ``text`` and ``n_chars`` is recomputed.
    """
    schema = joined_df.schema["row"].dataType
    updates = {"text": col("changed"), "n_chars": length("changed")}

    def unpack(name: str) -> Column:
        original = col("row")[name]
        dtype = schema[name].dataType
        return (
            coalesce(updates[name].cast(dtype), original)
            if name in updates
            else original
        )

    updated_df = joined_df.select("row", new_text.alias("changed"), *extra_cols)
    return updated_df.select(
        *(unpack(name).alias(name) for name in schema.names), *extra_cols
    )


def merge_spans(spans_df: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per ``key``."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = spans_df.withColumn("opens", col("start") > prev_max_end)
    grouped = flagged_df.withColumn("run", count_if("opens").over(window)).groupBy(
        key, "run"
    )
    merged_df = grouped.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return merged_df.groupBy(key).agg(sorted_spans.alias("spans"))
