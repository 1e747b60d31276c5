"""Queries that run the operators on a data directory's tables and return one row per document."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from beatbook.llm.corpus import is_held_out, read_benchmark, read_documents, read_labels
from beatbook.llm.decontamination import find_contamination
from beatbook.llm.host_rules import apply_host_rules
from beatbook.llm.license_templates import NAME_TEMPLATES
from beatbook.llm.licenses import scan_licenses
from beatbook.llm.mixing import plan_mix
from beatbook.llm.near_duplicates import group_near_duplicates
from beatbook.llm.quality import grade_quality, train_quality_model
from beatbook.llm.secrets import GENERIC_RULES, scan_secrets
from beatbook.llm.sketches import SimilarityConfig
from beatbook.llm.surrogates import pseudonymize
from beatbook.llm.token_counts import count_tokens
from beatbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

SURROGATE_KEY_SETTING = "spark.beatbook.surrogateSecret"
# This key is public, so it is only suitable for demo runs.
_DEMO_KEY = "trial key"


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the ``toxic`` labels, excluding the 20% holdout set."""
    labels = read_labels(spark, data_dir).filter(~is_held_out())
    train_labels = labels.select("doc_id", col("toxic").alias("label"))
    return train_toxicity_model(read_documents(spark, data_dir), train_labels)


def rotating_weight() -> Column:
    """Return a weight that cycles through 1, 2, 3 by source rank."""
    return (col("source_rank") - 1) % 3 + 1


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Count and locate the secrets in each document.

    ``spans`` lists all findings as ``kind:start:end``. ``base_sha256`` hashes only the findings of
    the generic rules, so it stays stable when new format-specific rules are added.
    """
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda f: concat_ws(":", f.kind, f.start, f.end))
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir), ledger_dir).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_findings(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    overlaps = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        size("near_items").cast("long").alias("n_near_items"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag its toxic sentences."""
    scored = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "sentences"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade documents on the scale 0 (low quality), 1 (good but toxic), 2 (good and non-toxic).

    ``kept`` flags grade 1 or higher. Training uses the rated documents outside the 20% holdout set.
    """
    docs = read_documents(spark, data_dir)
    labels = read_labels(spark, data_dir)
    grade = when(col("quality") == 0, 0).when(col("quality") == 1, 2 - col("toxic"))
    ratings = labels.filter(~is_held_out()).select("doc_id", grade.alias("label"))
    graded = grade_quality(docs, train_quality_model(docs, ratings, grades=3))
    return graded.withColumn("held_out", is_held_out())


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's tokens, by default with ``byte_bpe_50k.json`` of ``TOKENIZER_DIR``."""
    if tokenizer_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a tokenizer's file, or set TOKENIZER_DIR to its folder"
            )
        tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, including repeats, in a mix with rotating weights."""
    mix = plan_mix(read_documents(spark, data_dir), rotating_weight())
    sampled_counts = mix.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = mix.documents.join(sampled_counts, "row", "left").fillna(0, "taken")
    return documents.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "source"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses matched by name or by notice text.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only the three license name
    templates. ``score`` is the highest match score, or zero if nothing matches.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    name_matches = F.filter(
        "matches", lambda match: match.template < len(NAME_TEMPLATES)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["word"]).alias("first_word"),
        array_max(name_matches["word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates.

    The key is read from the session config ``spark.beatbook.surrogateSecret``. If it is unset, a
    public demo key is used, which makes the original values guessable.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY)
    pseudonymized = pseudonymize(
        read_documents(spark, data_dir).select("doc_id", "text"), key
    )
    n_replaced = size("replacements").cast("long").alias("n_replaced")
    return pseudonymized.select("doc_id", "text", n_replaced, "replacements")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using ``source`` as the host column."""
    return apply_host_rules(read_documents(spark, data_dir), host="source")
