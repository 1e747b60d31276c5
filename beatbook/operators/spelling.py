"""Fuzzy matching against a vocabulary by Levenshtein distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    transform,
    when,
)

from beatbook.functions import ColumnLike, as_column
from beatbook.operators.joins import lookup_join
from beatbook.operators.rows import with_columns_no_pushdown, union_by_name
from beatbook.operators.sizing import collect_if_small
from beatbook.workspace import materialize

_MAX_NGRAM_LENGTH = 4


def find_closest_spelling(
    names: DataFrame, column: str, vocabulary: DataFrame
) -> DataFrame:
    """Add the closest ``word`` in ``vocabulary`` and its ``edit_distance``.

    ``column`` must be unique and non-null. Ties go to the lexicographically smallest word, and both
    added columns are null if the vocabulary is empty.
    """
    words = vocabulary.select("word").dropna().distinct()
    local_words = collect_if_small(words)
    if local_words is None:
        matched = names.join(
            _search_by_ngrams(names.select(column), column, words), column
        )
    else:
        word_array = lit(local_words["word"].to_pylist()).cast("array<string>")
        matched = with_columns_no_pushdown(
            names,
            best=array_min(
                transform(word_array, lambda w: _score_candidate(column, w))
            ),
        )
    return matched.select(*names.columns, "best.word", "best.edit_distance")


def _score_candidate(column: str, word: ColumnLike) -> Column:
    return struct(
        levenshtein(column, word).alias("edit_distance"), as_column(word).alias("word")
    )


def _search_by_ngrams(names: DataFrame, column: str, words: DataFrame) -> DataFrame:
    """Search a vocabulary of any size, comparing each name only with words that share an n-gram.

    Given e + 1 non-overlapping n-grams of a name, e edits leave at least one intact. A best match
    within e edits is therefore final; the remaining names are retried with e doubled. Once e
    reaches a name's length, its n-grams are empty and every word is a candidate.
    """
    with_ngram_size = words.withColumn(
        "size", explode(sequence(lit(0), lit(_MAX_NGRAM_LENGTH)))
    )
    starts = sequence(lit(1), greatest(length("word") - col("size") + 1, lit(1)))
    ngram_spans = with_ngram_size.select("word", "size", explode(starts).alias("start"))
    ngram_index = ngram_spans.select(
        "word", substr("word", "start", "size").alias("piece")
    )
    ngram_index = materialize(ngram_index.distinct())

    resolved, max_edits = [], 1
    while not resolved or not names.isEmpty():
        ngram_size = least(
            floor(length(column) / (max_edits + 1)).cast("int"), lit(_MAX_NGRAM_LENGTH)
        )
        segments = names.withColumn("part", explode(sequence(lit(0), lit(max_edits))))
        ngram = substr(column, col("part") * ngram_size + 1, ngram_size).alias("piece")
        name_ngrams = segments.select(column, ngram).distinct()
        candidates = lookup_join(
            name_ngrams, ngram_index, ["piece"], "left", stored=True
        )
        score = when(isnotnull("word"), _score_candidate(column, "word"))
        best_matches = materialize(
            candidates.groupBy(column).agg(F.min(score).alias("best"))
        )
        is_resolved = (ngram_size == 0) | coalesce(
            col("best.edit_distance") <= max_edits, lit(False)
        )
        resolved.append(best_matches.filter(is_resolved))
        names = best_matches.filter(~is_resolved).select(column)
        max_edits = max_edits * 2
    return union_by_name(*resolved)
