"""Detect benchmark contamination in training documents using a positional index.

Benchmark items are split into word n-grams. An item shorter than the n-gram size produces a single
n-gram, and an item with no words produces none.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from beatbook.llm.corpus import doc_join_key, pack_and_join, merge_spans, text_or_empty
from beatbook.llm.expressions import ALPHANUMERIC_WORD_PATTERN, count_matches
from beatbook.llm.phrase_index import build_index, find_phrases, extract_terms
from beatbook.operators.joins import lookup_join
from beatbook.workspace import materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slop: int = 1,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans``, ``items`` and ``near_items`` for each input row.

    ``spans`` are the zero-based, end-exclusive word ranges covered by exact n-gram matches, and
    ``items`` the sorted ids of the matched items, as strings. ``near_items`` match only with words
    displaced by up to ``slop`` positions, e.g. after a swap or insertion. Item ids are
    deduplicated; a null item id is omitted but still contributes spans. Rows with null or duplicate
    ids are each evaluated on their own text. Pass a precomputed ``index`` of ``docs`` to reuse it.
    """
    ngrams_df, matches_df = _find_window_matches(
        docs, benchmark, ngram_size, slop, index
    )
    closest_df = matches_df.groupBy("doc", "phrase").agg(
        F.min("displacement").alias("displacement")
    )
    item_matches_df = lookup_join(
        closest_df, ngrams_df.select("phrase", "item").distinct(), ["phrase"]
    )
    exact_items = collect_set(when(col("displacement") == 0, col("item")))
    items_df = item_matches_df.groupBy("doc").agg(
        sort_array(exact_items).alias("items"),
        sort_array(array_except(collect_set("item"), exact_items)).alias("near_items"),
    )
    contamination_df = items_df.join(
        merge_spans(matches_df.filter("displacement = 0"), "doc"), "doc", "left"
    )
    word_counts_df = docs.select(
        doc_join_key(),
        count_matches(text_or_empty(), ALPHANUMERIC_WORD_PATTERN).alias("n_words"),
    )
    return lookup_join(word_counts_df, contamination_df, ["doc"], "left").select(
        "doc.doc_id",
        "n_words",
        *(
            coalesce(name, array()).alias(name)
            for name in ("spans", "items", "near_items")
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that contain a benchmark n-gram, leaving the other rows unchanged.

    The words of a match may be displaced by up to ``slop`` positions.
    """
    _, matches_df = _find_window_matches(docs, benchmark, ngram_size, slop, None)
    contaminated_df = matches_df.select("doc").distinct()
    return pack_and_join(docs, doc_join_key(), contaminated_df, "left_anti").select(
        "row.*"
    )


def _find_window_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    slop: int,
    index: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the benchmark n-grams and their matches, searching once per distinct n-gram."""
    if ngram_size < 1 or slop < 0:
        raise ValueError("a window needs a word, and the slop cannot be negative")
    items_df = benchmark.select(
        col("item_id").cast("string").alias("item"),
        extract_terms(text_or_empty()).alias("terms"),
    )
    starts = sequence(lit(1), greatest(size("terms") - ngram_size + 1, lit(1)))
    exploded_df = items_df.filter(size("terms") > 0).withColumn(
        "first", explode(starts)
    )
    sliced_df = exploded_df.select(
        "item", F.slice("terms", col("first"), ngram_size).alias("terms")
    )
    ngrams_df = materialize(sliced_df.withColumn("phrase", xxhash64("terms")))
    if index is None:
        index = build_index(docs, terms=items_df.select(explode("terms")))
    phrases_df = ngrams_df.select("phrase", "terms").dropDuplicates(["phrase"])
    return ngrams_df, materialize(find_phrases(index, phrases_df, slop))
