"""Exact token counts with few tokenizer calls and no shuffle of pre-tokens.

A byte-level tokenizer merges only within a pre-token, so a text's count is the sum of the counts of
its pre-tokens. Tasks use a two-tier lookup: a broadcast hash table of frequent pre-tokens, and a
cache that each Python worker fills by encoding the table's misses.

Texts are split only at guaranteed pre-token boundaries. The few pieces that still hold several
pre-tokens are looked up and encoded like any other, so no Unicode table must match the tokenizer's.
"""

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from beatbook.llm import batches
from beatbook.llm.batches import TextBatch
from beatbook.llm.corpus import text_or_empty

_MAX_VOCABULARY_BYTES = 64 * 2**20
_CACHE_ENTRIES = 2**19
_SAMPLING_TASKS = 4
_MAX_FREQUENT_PIECE_BYTES = 64
_ENCODE_BATCH_SIZE = 4096
# Non-ASCII whitespace code points.
_UNICODE_SPACES = (
    *(0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200B)),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
_UNICODE_SPACE_PATTERN = re.compile("|".join(map(chr, _UNICODE_SPACES)).encode())


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_size: int = 2**18,
    sample_rows: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, even for null or duplicate ids.

    Counts match the ``tokenizers`` library for a ``.json`` file and ``sentencepiece`` for a
    ``.model`` file, without added special tokens, truncation or padding. Tokenizers that are not
    plain byte-level ones encode each distinct text whole.

    The lookup table holds up to ``table_size`` pre-tokens from about ``sample_rows`` texts. Both
    settings affect only performance. The tokenizer file is read on the driver and broadcast.
    """
    vocabulary = _read_vocabulary(Path(tokenizer_path))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    frequent = _frequent_pieces(
        texts.select("text"), vocabulary, table_size, sample_rows
    )
    state_bc = docs.sparkSession.sparkContext.broadcast(
        {**vocabulary, **_build_hash_table(*frequent)}
    )
    count_udf = batches.text_udf(
        lambda batch: _count_batch_tokens(batch, state_bc.value), "long"
    )
    return texts.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        count_udf("text").alias("n_tokens"),
    )


def _read_vocabulary(path: Path) -> dict:
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"a tokenizer is a .json or a .model file, not {path.name}")
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path.name} is too large to send to every executor")
    content = path.read_bytes()
    split_table = np.zeros((256, 256), dtype=bool)
    if path.suffix == ".json" and _is_plain_byte_level(config := json.loads(content)):
        byte = np.arange(256)
        is_space = ~np.frombuffer(batches.NOT_SPACE, dtype=bool)
        is_alnum = np.frombuffer(batches.ALPHANUMERIC, dtype=bool) & (byte < 128)
        is_punctuation = (byte > 32) & (byte < 127) & ~is_alnum
        split_table = np.outer(~is_space, is_space) | np.outer(is_alnum, is_punctuation)
        for token in config["added_tokens"]:
            token_bytes = list(token["content"].encode())
            split_table[token_bytes[:-1], token_bytes[1:]] = False
    return {"format": path.suffix, "content": content, "cuts": split_table.ravel()}


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    context_flags = ("lstrip", "rstrip", "single_word")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag] for token in config["added_tokens"] for flag in context_flags
        )
    )


def _build_encoder(vocabulary: dict) -> Callable[[list[str]], list]:
    if vocabulary["format"] == ".model":
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(
            model_proto=vocabulary["content"], num_threads=1
        ).encode
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary["content"])
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda pieces: [
        tokenizer.encode(piece, add_special_tokens=False) for piece in pieces
    ]


def _encoded_lengths(
    encode: Callable[[list[str]], list], pieces: list[bytes]
) -> Iterator[int]:
    for start in range(0, len(pieces), _ENCODE_BATCH_SIZE):
        chunk = pieces[start : start + _ENCODE_BATCH_SIZE]
        yield from map(len, encode([piece.decode(errors="replace") for piece in chunk]))


def _pretokenize(batch: TextBatch, split_table: np.ndarray) -> batches.Spans:
    """Split between the byte pairs marked in ``split_table``, but never after whitespace."""
    data = np.frombuffer(batch.data, dtype=np.uint8)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = split_table[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[
        [space.end() for space in _UNICODE_SPACE_PATTERN.finditer(batch.data)]
    ] = False
    line_feeds = batch.offsets[1:] - 1
    is_boundary[batch.offsets] = is_boundary[line_feeds] = True
    boundaries = np.flatnonzero(is_boundary)
    separators = np.searchsorted(boundaries, line_feeds)
    starts = np.delete(boundaries[:-1], separators)
    ends = np.delete(boundaries[1:], separators)
    return batches.Spans(starts, ends, np.searchsorted(starts, batch.offsets))


def _frequent_pieces(
    texts: DataFrame, vocabulary: dict, table_size: int, sample_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and token counts of the top pieces, merged from a fixed number of tasks."""

    def find_top_pieces(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = Counter()
        for batch in (
            batch
            for chunk in chunks
            for batch in batches.iter_text_batches(chunk["text"])
        ):
            starts, ends, _ = _pretokenize(batch, vocabulary["cuts"])
            is_short = ends - starts <= _MAX_FREQUENT_PIECE_BYTES
            frequencies.update(batch.slices(starts[is_short], ends[is_short]))
            if len(frequencies) > 2 * table_size:
                frequencies = Counter(dict(frequencies.most_common(table_size)))
        pieces = [
            piece for piece, count in frequencies.most_common(table_size) if count > 1
        ]
        offsets = batches.counts_to_offsets([len(piece) for piece in pieces])
        yield pa.record_batch(
            {
                "hash": batches.hash_ranges(
                    b"".join(pieces), offsets[:-1], offsets[1:]
                ).view(np.int64),
                "tokens": pa.array(
                    _encoded_lengths(_build_encoder(vocabulary), pieces), pa.int64()
                ),
                "times": pa.array(map(frequencies.get, pieces), pa.int64()),
            }
        )

    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
    partial_counts = sample.repartition(_SAMPLING_TASKS).mapInArrow(
        find_top_pieces, "hash long, tokens long, times long"
    )
    merged = (
        partial_counts.toArrow()
        .group_by(["hash", "tokens"])
        .aggregate([("times", "sum")])
    )
    top_pieces = merged.sort_by([("times_sum", "descending")])[:table_size]
    return (
        top_pieces["hash"].to_numpy().view(np.uint64),
        top_pieces["tokens"].to_numpy(),
    )


def _hash_slots(hashes: np.ndarray, size: int, probe: int) -> np.ndarray:
    return (hashes >> np.uint64(32 * probe)).view(np.int64) & (size - 1)


def _build_hash_table(hashes: np.ndarray, counts: np.ndarray) -> dict:
    """Build a two-choice hash table of nine-byte slots, skipping pieces that collide in both."""
    size = 2 << len(hashes).bit_length()
    keys = np.zeros(size, dtype=np.uint64)
    lengths = np.zeros(size, dtype=np.uint8)
    for probe in range(2):
        slots, first_idx = np.unique(
            _hash_slots(hashes, size, probe), return_index=True
        )
        free = lengths[slots] == 0
        keys[slots[free]], lengths[slots[free]] = (
            hashes[first_idx[free]],
            counts[first_idx[free]],
        )
        hashes = np.delete(hashes, first_idx[free])
        counts = np.delete(counts, first_idx[free])
    return {"keys": keys, "lengths": lengths}


def _count_batch_tokens(batch: TextBatch, state: dict) -> pa.Array:
    starts, ends, offsets = _pretokenize(batch, state["cuts"])
    hashes = batches.hash_ranges(batch.data, starts, ends)
    counts = np.zeros(len(hashes), dtype=np.int64)
    missing = np.arange(len(hashes))
    for probe in range(2):
        slots = _hash_slots(hashes[missing], len(state["keys"]), probe)
        counts[missing] = state["lengths"][slots]
        missing = missing[state["keys"][slots] != hashes[missing]]
    rare_hashes, first_idx, inverse = np.unique(
        hashes[missing], return_index=True, return_inverse=True
    )
    rare_idx = missing[first_idx]
    counts[missing] = _count_tokens_cached(
        batch, rare_hashes, starts[rare_idx], ends[rare_idx], state
    )[inverse]
    return pa.array(np.diff(batches.counts_to_offsets(counts)[offsets]))


def _count_tokens_cached(
    batch: TextBatch,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    state: dict,
) -> np.ndarray:
    """Count tokens per piece, caching in the broadcast value since workers keep it across tasks."""
    if "cache" not in state:
        state.update(cache={}, encode=_build_encoder(state))
    cache = state["cache"]
    counts = np.array([cache.get(key, -1) for key in hashes.tolist()], dtype=np.int64)
    misses = np.flatnonzero(counts < 0)
    counts[misses] = list(
        _encoded_lengths(state["encode"], batch.slices(starts[misses], ends[misses]))
    )
    if len(cache) > _CACHE_ENTRIES:
        cache.clear()
    cache.update(zip(hashes[misses].tolist(), counts[misses].tolist()))
    return counts
