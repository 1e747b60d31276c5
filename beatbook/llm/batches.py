"""Vectorised tokenisation and hashing inside a task, without creating a Python object per word."""

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Target batch size in bytes, chosen to keep the working arrays in the CPU cache.
_BATCH_BYTES = 2**19
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)

# Lookup tables flagging which byte values are part of a word. Non-ASCII bytes always are.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


class Spans(NamedTuple):
    """Byte ranges in text order. The ranges for text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBatch:
    """A UTF-8 buffer of concatenated, newline-terminated texts. Null is treated as empty."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = (
            terminated.buffers()[2][: self.offsets[-1]].to_pybytes()
            if len(texts)
            else b""
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, byte_table: bytes) -> Spans:
        """Return word spans: the maximal runs of bytes flagged in ``byte_table``."""
        starts, ends = find_byte_runs(byte_table, self.data)
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each range."""
        return [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def code_points_before(
        self, byte_offsets: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within the given texts."""
        continuations = np.flatnonzero(
            np.frombuffer(self.data, dtype=np.uint8) >> 6 == 2
        )
        starts = self.offsets[text_ids]
        extra_bytes = np.searchsorted(continuations, byte_offsets) - np.searchsorted(
            continuations, starts
        )
        return (byte_offsets - starts - extra_bytes).astype(np.int32)


def find_byte_runs(byte_table: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of bytes flagged in ``byte_table``.

    The last byte of ``data`` must not be flagged.
    """
    in_run = np.frombuffer(b"\0" + data.translate(byte_table), dtype=bool)
    boundaries = np.flatnonzero(in_run[1:] != in_run[:-1])
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def steps(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Return bounds of consecutive chunks costing at most ``budget``, excluding the first item."""
    chunk_ids = np.cumsum(costs, dtype=np.int64) // budget
    return itertools.pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(costs)]
    )


def iter_text_batches(texts: pa.Array) -> Iterator[TextBatch]:
    """Yield batches of roughly equal byte size. A text is never split across batches."""
    for start, end in steps(
        pc.binary_length(texts).fill_null(0).to_numpy(), _BATCH_BYTES
    ):
        yield TextBatch(texts[start:end])


def text_udf(
    batch_fn: Callable[[TextBatch], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that returns one value per text in a batch."""

    def map_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(batch) for batch in iter_text_batches(texts)])

    return arrow_udf(map_batches, return_type)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the group offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def offsets_to_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the group offsets."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def to_list_array(
    row_ids: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group values into a list array of length ``n_rows``. Values must be sorted by row id."""
    offsets = np.searchsorted(row_ids, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers that mixes all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, dtype="<u8", buffer=data + bytes(8), strides=(1,)
    )
    block_offsets = counts_to_offsets((ends - starts + 7) >> 3)
    range_ids = offsets_to_group_ids(block_offsets)
    byte_offsets = starts[range_ids] + 8 * offsets_to_positions(block_offsets)
    remaining_bytes = ends[range_ids] - byte_offsets
    blocks = uint64_view[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    sums = np.cumsum(mix64(blocks ^ mix64(remaining_bytes.view(np.uint64))))
    return np.diff(sums[block_offsets[1:] - 1], prepend=np.uint64(0))


def lookup_hashes(sorted_keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``sorted_keys``, or -1 if it is missing.

    A lookup table on the low 16 bits filters out most misses before the binary search.
    """
    prefilter = np.zeros(2**16, dtype=bool)
    prefilter[sorted_keys.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
    positions = np.minimum(
        np.searchsorted(sorted_keys, hashes[candidates]), len(sorted_keys) - 1
    )
    indices = np.full(len(hashes), -1, dtype=np.int32)
    indices[candidates] = np.where(
        sorted_keys[positions] == hashes[candidates], positions, -1
    )
    return indices
