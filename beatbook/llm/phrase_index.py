"""A persisted positional inverted index, with phrase and proximity search over its posting lists.

Text is split on ASCII punctuation and whitespace, and A-Z is lowercased. A term is the 64-bit hash
of a word. The index is partitioned by document and sorted by term within each file, so building it
requires no shuffle and the posting list of a very common word is spread across all files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from beatbook.llm.corpus import doc_join_key
from beatbook.llm.expressions import ALPHANUMERIC_WORD_PATTERN, ascii_lower, find_all
from beatbook.operators.joins import lookup_join
from beatbook.workspace import materialize, resolve_table_folder

# Join postings in buckets of this many words to avoid a quadratic join on heavily repeated words.
_BUCKET_WORDS = 16
_MATCH_COLUMNS = ("doc", "phrase", "start", "end")


def extract_words(text: Column) -> Column:
    """Tokenize a text into the normalized words used by the index."""
    return find_all(ascii_lower(text), ALPHANUMERIC_WORD_PATTERN)


def extract_terms(text: Column) -> Column:
    """Return the terms (word hashes) of a text, in order."""
    return transform(extract_words(text), lambda word: xxhash64(word))


def build_index(
    docs: DataFrame, path: str | None = None, terms: DataFrame | None = None
) -> DataFrame:
    """Write one posting per word: ``term``, ``doc_id``, ``text_hash`` and zero-based ``position``.

    ``path`` must not exist yet, and defaults to a subfolder of the shared folder. If the query
    phrases are known in advance, pass their ``terms`` to skip posting lists that will never be read.
    """
    keyed_docs = docs.select(doc_join_key(), "text").select("doc.*", "text")
    words = keyed_docs.select(
        "*", posexplode(extract_words(col("text"))).alias("position", "word")
    )
    postings = words.select(
        xxhash64("word").alias("term"), "doc_id", "text_hash", "position"
    )
    if terms is not None:
        postings = _filter_postings(postings, terms)
    path = path or resolve_table_folder(docs.sparkSession, "postings")
    postings.sortWithinPartitions("term").write.parquet(path)
    return docs.sparkSession.read.schema(postings.schema).parquet(path)


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all phrase matches in which each word is within ``slop`` of its expected position.

    ``phrases`` has a unique ``phrase`` and its ``terms``. A match has ``doc``, ``phrase``,
    ``start``, an exclusive ``end`` and its ``displacement``: the maximum distance of any word from
    its expected position, which is zero for an exact match.
    """
    postings = index.select(
        "term", struct("doc_id", "text_hash").alias("doc"), "position"
    )
    ranked = materialize(_order_terms_by_frequency(postings, phrases))
    rarest = col("slots")[0]
    second_rarest = coalesce(get("slots", 1), rarest)
    # Overlapping phrases often share their two rarest words, so intersect those lists only once.
    probe = struct(
        rarest.term.alias("term"),
        second_rarest.term.alias("partner"),
        (second_rarest.offset - rarest.offset).alias("gap"),
    )
    phrase_probes = ranked.withColumn("probe", probe)
    anchors = materialize(
        _find_anchors(postings, phrase_probes.select("probe").distinct(), slop)
    )

    candidates = lookup_join(anchors, phrase_probes, ["probe"], stored=True)
    start = col("anchor") - rarest.offset
    candidate_spans = candidates.withColumns(
        {"start": start, "end": start + size("slots")}
    )
    candidate_postings = lookup_join(
        postings, anchors.select("doc").distinct(), ["doc"], "left_semi"
    )
    return _verify_candidates(
        candidate_spans.select(*_MATCH_COLUMNS, inline("slots")),
        candidate_postings,
        slop,
    )


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return lookup_join(postings, terms.toDF("term").distinct(), ["term"], "left_semi")


def _intersect_postings(
    queries: DataFrame, expected_pos: Column, postings: DataFrame, max_shift: int
) -> DataFrame:
    """Join ``queries`` on ``doc`` and ``term`` to postings near ``expected_pos``, adding ``shift``."""

    def to_bucket(position: Column) -> Column:
        return floor(position / _BUCKET_WORDS).cast("int")

    buckets = explode(
        sequence(
            to_bucket(expected_pos - max_shift), to_bucket(expected_pos + max_shift)
        )
    )
    bucketed_postings = postings.withColumn("stretch", to_bucket(col("position"))).hint(
        "merge"
    )
    joined = queries.withColumn("stretch", buckets).join(
        bucketed_postings, ["doc", "stretch", "term"]
    )
    return joined.withColumn("shift", col("position") - expected_pos).filter(
        F.abs("shift") <= max_shift
    )


def _order_terms_by_frequency(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return phrases whose terms are all indexed, with ``slots`` sorted by posting list length."""
    slots = phrases.select("phrase", posexplode("terms").alias("offset", "term"))
    posting_lists = _filter_postings(postings, slots.select("term")).groupBy("term")
    with_counts = lookup_join(
        slots, posting_lists.agg(count("*").alias("postings")), ["term"], "left"
    )
    by_frequency = sort_array(collect_list(struct("postings", "term", "offset")))
    ranked = with_counts.groupBy("phrase").agg(by_frequency.alias("slots"))
    return ranked.filter(col("slots")[0].postings.isNotNull())


def _find_anchors(postings: DataFrame, probes: DataFrame, slop: int) -> DataFrame:
    """Intersect each probe's two posting lists to find ``term`` positions with ``partner`` nearby."""
    anchor_postings = postings.withColumnRenamed("position", "anchor")
    rarest_postings = lookup_join(anchor_postings, probes.select("probe.*"), ["term"])
    queries = rarest_postings.withColumnsRenamed({"term": "rarest"}).withColumnsRenamed(
        {"partner": "term"}
    )
    partner_postings = _filter_postings(postings, probes.select("probe.partner"))
    hits = _intersect_postings(
        queries, col("anchor") + col("gap"), partner_postings, 2 * slop
    )
    probe = struct(col("rarest").alias("term"), col("term").alias("partner"), "gap")
    return hits.select("doc", "anchor", probe.alias("probe")).distinct()


def _verify_candidates(slots: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Keep candidates that contain all their words, adjusting each to its best-aligned start.

    The rarest word may itself be ``slop`` positions off, so the others may be twice as far from it.
    Ties are broken by the smallest adjustment, so an exact match keeps its start position.
    """
    adjustments = range(-slop, slop + 1)
    hits = _intersect_postings(slots, col("start") + col("offset"), postings, 2 * slop)
    distances = array(
        *(F.min(F.abs(col("shift") - adjustment)) for adjustment in adjustments)
    )
    min_distances = hits.groupBy(*_MATCH_COLUMNS, "offset").agg(
        distances.alias("distances")
    )
    alignments = (
        struct(
            F.max(col("distances")[i]).alias("displacement"),
            lit(abs(adjustment)).alias("length"),
            lit(adjustment).alias("move"),
        )
        for i, adjustment in enumerate(adjustments)
    )
    scored = min_distances.groupBy(*_MATCH_COLUMNS).agg(
        count("*").alias("words"), array_min(array(*alignments)).alias("fit")
    )
    matches = scored.filter(f"words = end - start AND fit.displacement <= {slop}")
    aligned = matches.withColumns(
        {bound: col(bound) + col("fit.move") for bound in ("start", "end")}
    )
    return aligned.groupBy(*_MATCH_COLUMNS).agg(
        F.min("fit.displacement").alias("displacement")
    )
