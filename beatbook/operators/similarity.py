"""Set similarity join: find each set's best match with a Jaccard similarity of at least 3/4.

Sets are sorted arrays in the column ``codes``. At that threshold, the intersection covers at least
three quarters of each set and the symmetric difference is at most a third of either set's size.
There are no false negatives.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from beatbook.functions.sets import apply_subset_mask, subset_masks
from beatbook.operators.aggregates import count_by
from beatbook.operators.joins import lookup_join, salted_join
from beatbook.workspace import materialize

MIN_SIMILARITY = 3 / 4
# Queries up to this size are matched by subset enumeration, larger ones by prefix filtering.
_MAX_SHORT_QUERY_SIZE = 11


def find_most_similar(
    queries: DataFrame, targets: DataFrame, target_id: str
) -> DataFrame:
    """Return the best match's ``target_id``, ``shared`` and ``similarity`` for each query set.

    The sets on each side must be distinct and non-empty, and IDs must not be null. Ties are broken
    by the smallest ID.
    """
    targets = targets.select("codes", col(target_id).alias("target"))
    is_short = F.size("codes") <= _MAX_SHORT_QUERY_SIZE
    matches = _match_by_subsets(queries.filter(is_short), targets).unionByName(
        _match_by_triples(queries.filter(~is_short), targets)
    )
    similarity = col("shared") / (F.size("codes") + col("target_size") - col("shared"))
    scored = matches.withColumn("similarity", similarity)
    best_match = F.min(
        struct(-col("similarity"), "target", "shared", "similarity")
    ).alias("best")
    return (
        scored.filter(col("similarity") >= MIN_SIMILARITY)
        .groupBy("codes")
        .agg(best_match)
        .select(
            "codes",
            col("best.target").alias(target_id),
            "best.shared",
            "best.similarity",
        )
    )


def _with_large_subsets(sets: DataFrame) -> DataFrame:
    """Return one row per ``common`` subset that a set could share with a matching short query."""

    def subset_sizes(length: int) -> range:
        return range(
            math.ceil(length * MIN_SIMILARITY), min(length, _MAX_SHORT_QUERY_SIZE) + 1
        )

    masks = subset_masks(
        "codes", math.floor(_MAX_SHORT_QUERY_SIZE / MIN_SIMILARITY), subset_sizes
    )
    with_masks = sets.withColumn("mask", explode(masks))
    return with_masks.withColumn("common", apply_subset_mask("codes", "mask")).drop(
        "mask"
    )


def _match_by_subsets(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Match short queries to targets by joining on shared subsets.

    Among the targets that contain a given subset, the smallest is the most similar. Each subset
    therefore needs only one target, which avoids enumerating all pairs of similar sets.
    """
    smallest_target = F.min(
        struct(F.size("codes").alias("target_size"), "target")
    ).alias("smallest")
    subset_index = _with_large_subsets(targets).groupBy("common").agg(smallest_target)
    joined = salted_join(_with_large_subsets(queries), subset_index, ["common"])
    return joined.select("codes", "smallest.*", F.size("common").alias("shared"))


def _match_by_triples(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the exact overlap only for pairs of compatible sizes that share three rare items."""
    long_targets = targets.filter(
        F.size("codes") >= (_MAX_SHORT_QUERY_SIZE + 1) * MIN_SIMILARITY
    )
    combined = queries.unionByName(long_targets, allowMissingColumns=True)
    sets = materialize(combined.withColumn("set", monotonically_increasing_id()))
    pairs = lookup_join(
        candidate_pairs(sets), sets.drop("target"), ["set"], stored=True
    )
    target_sets = sets.select(
        col("set").alias("other"), col("codes").alias("offered"), "target"
    )
    return lookup_join(pairs, target_sets, ["other"], stored=True).select(
        "codes",
        F.size("offered").alias("target_size"),
        "target",
        F.size(array_intersect("codes", "offered")).alias("shared"),
    )


def candidate_pairs(sets: DataFrame) -> DataFrame:
    """Return distinct ID pairs of a long query (``set``) and a candidate target (``other``).

    Queries are the sets with a null ``target``. With items sorted by ascending frequency, the
    ``2p + 1`` rarest shared items lie within each set's prefix: its first quarter plus ``2p + 1``
    items. When they are hashed into ``p`` buckets, the pigeonhole principle puts three in the same
    bucket. ``p`` doubles with the query size, which keeps a set's triple count linear in its size.
    """

    def get_num_buckets(query_size: Column) -> Column:
        exponent = floor(
            log2(greatest(query_size / (_MAX_SHORT_QUERY_SIZE + 1), lit(1.0)))
        )
        return F.pow(2, exponent).cast("int")

    items = sets.select("set", "target", explode("codes").alias("code"))
    with_frequency = lookup_join(
        items, count_by(items, ["code"]), ["code"], fact_rows="rows"
    )
    codes_by_frequency = sort_array(collect_list(struct("rows", "code")))["code"].alias(
        "codes"
    )
    sorted_sets = materialize(
        with_frequency.groupBy("set", "target").agg(codes_by_frequency)
    )

    size = F.size("codes")
    bucket_counts = map(
        get_num_buckets, [ceil(size * MIN_SIMILARITY), floor(size / MIN_SIMILARITY)]
    )
    queries = sorted_sets.filter("target IS NULL").withColumn(
        "parts", get_num_buckets(size)
    )
    targets = sorted_sets.dropna().withColumn(
        "parts", explode(array_distinct(array(*bucket_counts)))
    )
    target_signatures = _prefix_triples(targets).toDF("other", "other_size", "triple")
    joined = salted_join(_prefix_triples(queries), target_signatures, ["triple"])
    size_filter = least("size", "other_size") >= MIN_SIMILARITY * greatest(
        "size", "other_size"
    )
    return joined.filter(size_filter).select("set", "other").distinct()


def _prefix_triples(sets: DataFrame) -> DataFrame:
    """Return ``set``, ``size`` and the hash of each ``triple`` of prefix items in one bucket."""
    size = F.size("codes")
    num_buckets = col("parts")
    max_unmatched = (size - ceil(size * MIN_SIMILARITY)).cast("int")
    prefix = F.slice("codes", 1, max_unmatched + 2 * num_buckets + 1)
    buckets = transform(
        sequence(lit(0), num_buckets - 1),
        lambda bucket: F.filter(
            prefix, lambda item: pmod(F.hash(item), num_buckets) == bucket
        ),
    )
    seeded = sets.withColumns({"size": size, "triple": xxhash64(num_buckets)})
    signatures = seeded.withColumn("rest", explode(buckets))
    for _ in range(3):
        exploded = signatures.select("*", posexplode("rest").alias("place", "item"))
        remaining = F.slice("rest", col("place") + 2, F.size("rest")).alias("rest")
        signatures = exploded.select(
            "set", "size", xxhash64("triple", "item").alias("triple"), remaining
        )
    return signatures.drop("rest")
