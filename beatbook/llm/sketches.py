"""Shingle sets, bottom-k sketches and task-local similarity comparisons."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from beatbook.llm import batches
from beatbook.llm.batches import TextBatch
from beatbook.operators.components import label_components

SKETCH_TYPE = (
    "struct<n_shingles:long,fingerprint:struct<a:long,b:long>,"
    "sketch:array<long>,signature:array<long>,spare:long>"
)
# Approximate chunk size for pairwise comparisons, in 64-bit words.
_CHUNK_WORDS = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch size for near-duplicate detection.

    ``percent`` is the minimum Jaccard similarity between sets of ``shingle_words``-word shingles.
    ``miss_rate`` bounds the sketch filter's false negative rate for a pair exactly at that
    threshold. The rate drops sharply for more similar pairs, and is zero for pairs whose union has
    fewer than ``sketch_size`` shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity is from 1 to 100 percent"
            )
        if not self.least_common:
            raise ValueError(
                "the sketch is too small for this similarity and miss rate"
            )

    @cached_property
    def least_common(self) -> int:
        """Minimum number of shared hashes among the ``sketch_size`` smallest in a pair's union."""
        size = self.sketch_size
        threshold = self.percent / 100
        cdf = 0.0
        for overlap in range(size):
            cdf += (
                math.comb(size, overlap)
                * threshold**overlap
                * (1 - threshold) ** (size - overlap)
            )
            if cdf > self.miss_rate:
                return overlap
        return size

    def needed(self, n_retained: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required of a pair with ``n_retained`` retained hashes."""
        return np.minimum(self.least_common, -(-self.percent * n_retained // 100))


def shingle_sets(batch: TextBatch, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    starts, ends, offsets = batch.words(batches.NOT_SPACE)
    word_hashes = batches.hash_ranges(batch.data.lower(), starts, ends)
    remaining = offsets[1:][batches.offsets_to_group_ids(offsets)] - np.arange(
        len(word_hashes)
    )
    shingle_starts = np.flatnonzero(
        (remaining >= shingle_words) | (batches.offsets_to_positions(offsets) == 0)
    )
    shingles = np.zeros(len(shingle_starts), dtype=np.uint64)
    remaining = remaining[shingle_starts]
    for step in range(shingle_words):
        extended = batches.mix64(
            shingles + word_hashes.take(shingle_starts + step, mode="clip")
        )
        shingles = np.where(step < remaining, extended, shingles)

    hashes = shingles.view(np.int64)
    offsets = np.searchsorted(shingle_starts, offsets)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_indices = np.flatnonzero(
        (hashes != np.roll(hashes, 1)) | (batches.offsets_to_positions(offsets) == 0)
    )
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def shingle_lists(batch: TextBatch, similarity: SimilarityConfig) -> pa.Array:
    """Return each text's full shingle set as a list of hashes."""
    hashes, offsets = shingle_sets(batch, similarity.shingle_words)
    return batches.to_list_array(
        batches.offsets_to_group_ids(offsets), hashes, len(batch)
    )


def sketch_texts(batch: TextBatch, similarity: SimilarityConfig) -> pa.Array:
    """Compute a ``SKETCH_TYPE`` struct for each text.

    ``fingerprint`` identifies the full shingle set and ``sketch`` holds its smallest hashes.
    ``signature`` is a bitmap with a bit set for each sketch hash, and ``spare`` is the number of
    sketch hashes that may be missing from a similar text.
    """
    hashes, offsets = shingle_sets(batch, similarity.shingle_words)
    sizes = np.diff(offsets)
    in_sketch = batches.offsets_to_positions(offsets) < similarity.sketch_size
    row_ids = batches.offsets_to_group_ids(offsets)[in_sketch]
    sketch = hashes[in_sketch]
    width = -(-similarity.sketch_size // 16)
    signature = np.zeros(len(batch) * width, dtype=np.int64)
    np.bitwise_or.at(
        signature, row_ids * width + (sketch >> 6) % width, 1 << (sketch & 63)
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(batches.counts_to_offsets(values.view(np.int64))[offsets])

    sketch_lengths = np.minimum(sizes, similarity.sketch_size)
    return batches.to_struct_array(
        n_shingles=sizes,
        fingerprint=batches.to_struct_array(
            a=sum_per_text(hashes),
            b=sum_per_text(batches.mix64(hashes.view(np.uint64))),
        ),
        sketch=batches.to_list_array(row_ids, sketch, len(batch)),
        signature=batches.to_list_array(
            np.arange(len(signature)) // width, signature, len(batch)
        ),
        spare=sketch_lengths - similarity.needed(sketch_lengths),
    )


def overlapping(
    blocks: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Compare each block's ``probes`` with its ``targets`` by set size and signature overlap.

    Pairs are not emitted. Each block keeps its ``place`` and the members with a candidate match.
    """
    for batch in blocks:
        probes = _unpack_members(batch["probes"])
        targets = _unpack_members(batch["targets"])
        row_ids = batches.offsets_to_group_ids(probes["offsets"])
        target_counts = np.diff(targets["offsets"])[row_ids]
        for start, end in batches.steps(
            target_counts * targets["signature"].shape[1], _CHUNK_WORDS
        ):
            pair_offsets = batches.counts_to_offsets(target_counts[start:end])
            a = start + batches.offsets_to_group_ids(pair_offsets)
            b = targets["offsets"][row_ids[a]] + batches.offsets_to_positions(
                pair_offsets
            )
            is_eligible = _passes_size_filter(
                probes["n_shingles"][a], targets["n_shingles"][b], percent
            )
            is_eligible &= probes["component"][a] != targets["component"][b]
            a, b = a[is_eligible], b[is_eligible]
            overlap = _popcount(probes["signature"][a] & targets["signature"][b])
            is_candidate = overlap >= np.maximum(
                probes["least_bits"][a], targets["least_bits"][b]
            )
            probes["paired"][a[is_candidate]] = targets["paired"][b[is_candidate]] = (
                True
            )
        columns = [
            batch["place"],
            _filter_paired_members(batch["probes"], probes),
            _filter_paired_members(batch["targets"], targets),
        ]
        yield pa.record_batch(columns, batch.schema.names).take(
            np.unique(row_ids[probes["paired"]])
        )


def find_verified_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Link near duplicates in a tile, filtering pairs by sketch and verifying on the full sets.

    Returns at most one edge per text, which is enough to preserve the connected components.
    """
    text_batches = batches.iter_text_batches(tile["text"].combine_chunks())
    batch_shingles = [
        shingle_sets(batch, similarity.shingle_words) for batch in text_batches
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in batch_shingles])
    hashes = np.concatenate([hashes for hashes, _ in batch_shingles])
    offsets = batches.counts_to_offsets(sizes)
    _, ranks, doc_freqs = np.unique(hashes, return_inverse=True, return_counts=True)
    sketches = _padded_sketches(ranks, offsets, similarity.sketch_size)
    bitsets = _shared_value_bitsets(ranks, doc_freqs, offsets)

    node = tile["node"].to_numpy()
    component = tile["component"].to_numpy()
    words_per_text = len(node) * max(similarity.sketch_size, bitsets.shape[1])
    edges = []
    for start, end in batches.steps(np.full(len(node), words_per_text), _CHUNK_WORDS):
        is_eligible = _passes_size_filter(
            sizes[start:end, None], sizes, similarity.percent
        )
        is_eligible &= component[start:end, None] < component
        a, b = pairs = np.argwhere(is_eligible).T + [[start], [0]]
        a, b = candidates = pairs[
            :, _estimate_passes(sketches[a], sketches[b], similarity)
        ]
        overlap = _popcount(bitsets[a] & bitsets[b])
        edges.append(
            candidates[
                :, 100 * overlap >= similarity.percent * (sizes[a] + sizes[b] - overlap)
            ]
        )
    root = node[label_components(np.hstack(edges), len(node))]
    return pa.table({"node": node[root != node], "component": root[root != node]})


def _padded_sketches(
    ranks: np.ndarray, offsets: np.ndarray, sketch_size: int
) -> np.ndarray:
    positions = batches.offsets_to_positions(offsets)
    in_sketch = positions < sketch_size
    sketches = np.full(
        (len(offsets) - 1, sketch_size), np.iinfo(np.int32).max, dtype=np.int32
    )
    sketches[batches.offsets_to_group_ids(offsets)[in_sketch], positions[in_sketch]] = (
        ranks[in_sketch]
    )
    return sketches


def _shared_value_bitsets(
    ranks: np.ndarray, doc_freqs: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Encode each set as a bitset over the values that occur in more than one set."""
    is_shared = doc_freqs[ranks] > 1
    bit_indices = np.cumsum(doc_freqs > 1)[ranks[is_shared]]
    bitsets = np.zeros(
        (len(offsets) - 1, bit_indices.max(initial=0) // 64 + 1), dtype=np.int64
    )
    np.bitwise_or.at(
        bitsets,
        (batches.offsets_to_group_ids(offsets)[is_shared], bit_indices >> 6),
        1 << (bit_indices & 63),
    )
    return bitsets


def _estimate_passes(
    left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Check whether each sketch pair has enough overlap in the bottom-k sample of its union."""
    merged = np.sort(np.hstack([left, right]), axis=1)
    is_valid = merged[:, 1:] < np.iinfo(np.int32).max
    is_duplicate = is_valid & (merged[:, 1:] == merged[:, :-1])
    n_distinct = 1 + np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int32)
    overlap = (is_duplicate & (n_distinct <= similarity.sketch_size)).sum(axis=1)
    return overlap >= similarity.needed(n_distinct[:, -1])


def _passes_size_filter(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * np.minimum(a, b) >= percent * np.maximum(a, b)


def _popcount(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets.view(np.uint64)).sum(axis=1, dtype=np.int64)


def _unpack_members(member_lists: pa.ListArray) -> dict[str, np.ndarray]:
    flat = member_lists.flatten()
    field_names = ("component", "n_shingles", "spare")
    members = {name: flat.field(name).to_numpy() for name in field_names}
    members["signature"] = (
        flat.field("signature").flatten().to_numpy().reshape(len(flat), -1)
    )
    members["least_bits"] = _popcount(members["signature"]) - members["spare"]
    members["offsets"] = batches.counts_to_offsets(
        member_lists.value_lengths().to_numpy()
    )
    members["paired"] = np.zeros(len(flat), dtype=bool)
    return members


def _filter_paired_members(
    member_lists: pa.ListArray, members: dict[str, np.ndarray]
) -> pa.ListArray:
    paired_indices = np.flatnonzero(members["paired"])
    row_ids = batches.offsets_to_group_ids(members["offsets"])[paired_indices]
    return batches.to_list_array(
        row_ids, member_lists.flatten().take(paired_indices), len(member_lists)
    )
