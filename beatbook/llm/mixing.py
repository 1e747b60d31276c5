"""Mix sources to target weights using Sainte-Laguë apportionment of word blocks.

Each source's target is rounded to the nearest word and split into fixed-size blocks, plus a partial
block for the remainder. Each position in the mix is assigned to the source with the highest quotient
``target / (2 * blocks so far + 1)``, where a partial block replaces the 1 with its fill ratio.
Consecutive blocks form a shard. Every shard therefore has an integer quota per source, and in any
prefix of the shards, all sources reach the same fraction of their targets to within one block.

Each source's documents are then concatenated in a seeded order, repeated for as many epochs as
needed, and split into blocks. No document is reused until all others in its source have been used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from beatbook.llm.corpus import doc_join_key, unpack_with_text, text_or_empty
from beatbook.llm.expressions import WHITESPACE_WORD_PATTERN, count_matches, find_all
from beatbook.operators.joins import lookup_join
from beatbook.operators.ordering import with_position, with_running_total
from beatbook.operators.sizing import shuffle_partitions
from beatbook.workspace import materialize

_QUOTIENTS_PER_ROW = 2**14


class MixConfig(NamedTuple):
    """Size, block and shard settings for a mix.

    The mix contains ``share`` times the corpus word count, using no word more than ``repeats`` times.
    Blocks have ``block_words`` words. The block size is reduced if the smallest target would get
    fewer than ``least_blocks`` blocks, but not so far that the mix exceeds ``most_small_blocks``.
    Block size controls how finely sources are interleaved, never how many words a source gets.
    """

    share: float = 1.0
    repeats: int = 3
    block_words: int = 2048
    least_blocks: int = 50
    most_small_blocks: int = 2**20
    shard_blocks: int = 1024
    seed: int = 0


class MixPlan(NamedTuple):
    """The plan for a mix. Contains metadata only, no text.

    - ``documents``: one row per input row, with its ``row`` id, ``doc``, ``source``, ``size``, and
      the ``source_size`` and ``target`` of its source.
    - ``quotas``: the number of ``blocks`` per ``shard`` and ``source``.
    - ``pieces``: one row per document slice in a block, with its ``row``, ``doc``, ``source``,
      ``shard``, ``block``, ``epoch``, ``first_word`` (zero-based) and ``n_words``.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a weighted mix of ``docs``, measuring size in words delimited by ASCII whitespace.

    ``weight`` may reference ``source``, ``source_size`` and ``source_rank`` (one-based, in code point
    order). Null sources form one source, ranked last, and null or negative weights count as zero.
    Targets are capped at ``repeats`` times the source size, and the excess is redistributed to the
    other sources by weight. Quotient ties go to the lower rank. Rows with null or duplicate ids are
    included; rows without words are never sampled. The same rows and config give the same plan.
    """
    size = count_matches(text_or_empty(), WHITESPACE_WORD_PATTERN).alias("size")
    # Wrap the source in a struct to get a null-safe join key.
    source_key = struct("source").alias("origin")
    row_id = monotonically_increasing_id().alias("row")
    doc_sizes = materialize(docs.select(row_id, doc_join_key(), source_key, size))
    sources = _with_targets(doc_sizes, weight, config)
    documents = lookup_join(doc_sizes, sources, ["origin"], stored=True).drop("origin")

    active_sources = sources.filter("target > 0")
    total_words, min_target = (
        active_sources.agg(F.sum("target"), F.min("target")).fillna(0.0).first()
    )
    adaptive_block_words = max(
        1,
        min_target // config.least_blocks,
        -(-total_words // config.most_small_blocks),
    )
    block_words = min(config.block_words, int(adaptive_block_words))
    blocks = _apportion_blocks(active_sources, block_words, config)
    quotas = blocks.groupBy("shard", "source").agg(count("*").alias("blocks"))
    doc_slices = _split_into_blocks(documents, block_words, config)
    pieces = doc_slices.join(blocks.drop("source"), ["source_rank", "turn"]).drop(
        "source_rank", "turn"
    )
    return MixPlan(documents.drop("source_rank"), quotas, pieces)


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per piece in ``plan``, with the columns of ``docs`` and the piece's text.

    ``n_chars`` is updated to match the text. The added ``mix`` column contains ``shard``, ``block``,
    ``epoch``, ``first_word`` and ``n_words``, and replaces any existing column of that name. Rows
    with the same id, source and text all take their other columns from one of those rows.
    """
    join_key = struct("doc", "source").alias("key")
    placement = struct("shard", "block", "epoch", "first_word", "n_words")
    placements = (
        plan.pieces.groupBy("row", join_key)
        .agg(collect_list(placement).alias("places"))
        .drop("row")
    )
    packed = docs.drop("mix").select(struct("*").alias("row"), doc_join_key(), "source")
    joined = (
        packed.select("row", join_key).dropDuplicates(["key"]).join(placements, "key")
    )
    words = find_all(col("row.text"), rf"\G\s*+{WHITESPACE_WORD_PATTERN}\s*").alias(
        "words"
    )
    pieces = joined.select("row", "places", words).select(
        "*", explode("places").alias("mix")
    )
    start = col("mix.first_word").cast("int") + 1
    length = col("mix.n_words").cast("int")
    return unpack_with_text(
        pieces, array_join(F.slice("words", start, length), ""), "mix"
    )


def _with_targets(doc_sizes: DataFrame, weight: Column, config: MixConfig) -> DataFrame:
    """Return one row per source with its rank, size and target word count."""
    totals = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_sizes = totals.withColumn("source", col("origin.source"))
    ranked = with_position(source_sizes, [asc_nulls_last("source")], "source_rank")
    clamped_weight = greatest(weight.cast("double"), lit(0.0))
    sources = materialize(ranked.withColumn("weight", clamped_weight))

    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    cap = config.repeats * col("source_size")
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        [(corpus_words, capped_words, uncapped_weight, n_capped)] = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).collect()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight,
            (config.share * corpus_words - capped_words) / uncapped_weight,
        )
        prev_n_capped = n_capped
    target = least(col("weight") * words_per_weight, cap.cast("double"))
    return sources.withColumn("target", target).drop("weight")


def _allocated_words() -> Column:
    """Return the number of words allocated to a source in the mix."""
    return F.round("target").cast("long")


def _apportion_blocks(
    sources: DataFrame, block_words: int, config: MixConfig
) -> DataFrame:
    """Number all blocks by descending quotient. ``turn`` is the zero-based index within a source."""
    block_counts = sources.withColumn(
        "most", ceil(_allocated_words() / block_words)
    ).filter("most > 0")
    # A single source may have billions of quotients, so generate them in chunks across many tasks.
    chunks = block_counts.withColumn(
        "run", explode(sequence(lit(0), col("most") - 1, lit(_QUOTIENTS_PER_ROW)))
    ).repartition(shuffle_partitions(sources), "source_rank", "run")
    last_index = least(col("run") + _QUOTIENTS_PER_ROW, col("most")) - 1
    source_blocks = chunks.withColumn("turn", explode(sequence("run", last_index)))
    fill_ratio = least(_allocated_words() / block_words - col("turn"), lit(1.0))
    quotient = (col("target") / (2 * col("turn") + fill_ratio)).alias("quotient")
    quotients = source_blocks.select("source", "source_rank", "turn", quotient)
    ranked = with_position(
        quotients, [desc("quotient"), "source_rank", "turn"], "place"
    )
    blocks = ranked.withColumn("block", col("place") - 1)
    shard = floor(col("block") / config.shard_blocks).alias("shard")
    return blocks.select("source", "source_rank", "turn", shard, "block")


def _split_into_blocks(
    documents: DataFrame, block_words: int, config: MixConfig
) -> DataFrame:
    """Split documents at block boundaries, tagging each slice with its source's block ``turn``."""
    sort_key = xxhash64(lit(config.seed), "doc").alias("draw")
    eligible = documents.withColumn("granted", _allocated_words()).filter(
        "size > 0 AND granted > 0"
    )
    keyed = eligible.drop("target").select("*", sort_key)
    with_offsets = with_running_total(
        keyed, ["draw", "doc", "row"], "size", "before", ["source_rank"]
    )
    epochs = sequence(lit(0), floor((col("granted") - 1) / col("source_size")))
    doc_epochs = with_offsets.withColumn("epoch", explode(epochs))
    start = col("epoch") * col("source_size") + col("before")
    end = least(start + col("size"), "granted")
    block_indices = sequence(floor(start / block_words), floor((end - 1) / block_words))
    doc_slices = doc_epochs.filter(start < end).withColumn(
        "turn", explode(block_indices)
    )
    slice_start = greatest(start, col("turn") * block_words)
    slice_end = least(end, (col("turn") + 1) * block_words)
    return doc_slices.select(
        *("row", "doc", "source", "source_rank", "turn", "epoch"),
        (slice_start - start).alias("first_word"),
        (slice_end - slice_start).alias("n_words"),
    )
