"""Document quality rules and host-level filtering based on document failure rates.

Failure rates are noisy for hosts with few documents, so they are shrunk toward a beta prior fitted
to all hosts. A host is rejected only if its smoothed rate still exceeds the threshold, in which
case its passing documents are rejected as well.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
)

from beatbook.functions import ColumnLike
from beatbook.llm.corpus import text_or_empty
from beatbook.llm.expressions import (
    WHITESPACE_WORD_PATTERN,
    count_matches,
    find_all,
    let,
)
from beatbook.operators.joins import lookup_join
from beatbook.workspace import materialize

_NGRAM_SIZE = 5
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


class HostRuleThresholds(NamedTuple):
    """Thresholds for the document-level and host-level quality rules."""

    least_words: int = 10
    repeat_percent: int = 20
    symbols_per_word: float = 0.1
    duplicate_line_share: float = 0.5
    host_failure_rate: float = 0.5


def extract_host(url: ColumnLike) -> Column:
    """Return the lowercase host of a URL without a leading ``www.`` or ``m.``, or null."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def apply_host_rules(
    docs: DataFrame,
    host: ColumnLike = "source",
    thresholds: HostRuleThresholds = HostRuleThresholds(),
) -> DataFrame:
    """Return quality metrics, the host failure rate and a ``kept`` flag for each input row.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words in 5-grams that occur more than once.
    ``base_failed`` flags too few words (including empty text) or too many repeated words.
    ``rule_failed`` also flags too many symbols or duplicate lines. A document is ``kept`` if both
    it and its ``host_rate`` pass; a value exactly at its threshold passes.

    Rows with null or duplicate ids are included, and duplicate rows are each counted. Rows with a
    null host have no rate and are evaluated on the document rules alone.
    """
    metrics_df = materialize(
        _with_failure_flags(_compute_metrics(docs, host), thresholds)
    )
    rates_df = smoothed_failure_rates(metrics_df).select("host", "host_rate")
    joined_df = lookup_join(metrics_df, rates_df, ["host"], "left", stored=True)
    host_rejected = coalesce(
        col("host_rate") > thresholds.host_failure_rate, lit(False)
    )
    return joined_df.select(
        *metrics_df.drop("host", "rule_failed").columns,
        (~col("rule_failed") & ~host_rejected).alias("kept"),
        *("rule_failed", "host", "host_rate"),
        host_rejected.alias("host_rejected"),
    )


def smoothed_failure_rates(metrics_df: DataFrame) -> DataFrame:
    """Compute ``documents``, ``failures`` and the posterior mean ``host_rate`` per ``host``.

    The prior is fitted to the mean of the host rates and their variance in excess of sampling
    noise. Hosts are weighted equally so that a very large one cannot dominate the prior.
    """
    hosts_df = materialize(
        metrics_df.dropna(subset="host")
        .groupBy("host")
        .agg(count("*").alias("documents"), count_if("rule_failed").alias("failures"))
    )
    rate = col("failures") / col("documents")
    moments_df = hosts_df.agg(avg(rate), var_samp(rate), avg(1 / col("documents")))
    mean, variance, mean_inv_count = moments_df.fillna(0.0).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    excess_var = variance - mean * (1 - mean) * mean_inv_count
    strength = (
        mean * (1 - mean) * (1 - mean_inv_count) / excess_var - 1
        if excess_var > 0
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    posterior = (col("failures") + strength * mean) / (col("documents") + strength)
    return hosts_df.withColumn("host_rate", F.round(posterior, 9))


def _compute_metrics(docs: DataFrame, host: ColumnLike) -> DataFrame:
    input_df = docs.select("doc_id", text_or_empty(), host).toDF(
        "doc_id", "text", "host"
    )
    text = col("text")
    word_metrics = let(
        find_all(text, WHITESPACE_WORD_PATTERN),
        lambda words: array(
            size(words),
            length(concat_ws("", words)),
            _count_repeated_ngram_words(words),
        ),
    )
    line_metrics = let(
        F.filter(split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)),
        lambda lines: array(size(lines), size(lines) - size(array_distinct(lines))),
    )
    metrics = concat(word_metrics, line_metrics).cast("array<long>").alias("figures")
    metrics_df = input_df.select("*", metrics)
    n_words, word_chars, n_repeat_words, n_lines, n_dup_lines = (
        col("figures")[i] for i in range(5)
    )
    return metrics_df.select(
        "doc_id",
        "host",
        n_words.alias("n_words"),
        word_chars.alias("word_chars"),
        count_matches(text, "[#*$%&|<>]").alias("n_symbols"),
        n_dup_lines.alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        n_lines.alias("n_lines"),
    )


def _with_failure_flags(
    metrics_df: DataFrame, thresholds: HostRuleThresholds
) -> DataFrame:
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > thresholds.repeat_percent * n_words
    base_failed = (n_words < thresholds.least_words) | too_repetitive
    rule_failed = (
        base_failed
        | (col("n_symbols") > thresholds.symbols_per_word * n_words)
        | (col("n_dup_lines") > thresholds.duplicate_line_share * col("n_lines"))
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    ).drop("n_lines")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Most texts have no repeats, so return 0 early if all n-gram hashes are distinct. Otherwise, sort
    the n-grams by hash and text so that duplicates are adjacent.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_NGRAM_SIZE)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            neighbours = (get(sorted_ngrams, i + offset)["words"] for offset in (-1, 1))
            return ngram["words"].isin(*neighbours)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["first"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(_NGRAM_SIZE))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda ngram_hash, start: struct(
                ngram_hash.alias("hash"),
                concat_ws(" ", *get_ngram(start)).alias("words"),
                start.alias("first"),
            ),
        )
        exact_count = let(
            let(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), exact_count).otherwise(
            0
        )

    ngram_starts = sequence(lit(0), size(words) - _NGRAM_SIZE)
    hashes = transform(ngram_starts, lambda start: xxhash64(*get_ngram(start)))
    return when(size(words) > _NGRAM_SIZE, let(hashes, count_from_hashes)).otherwise(0)
