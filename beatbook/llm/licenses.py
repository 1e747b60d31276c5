"""License detection using a positional inverted index of each template's rarest words.

Words are weighted by inverse document frequency (IDF) across the templates, and only each
template's highest-weighted words are indexed, with their positions. Every indexed word in a text
votes for the start position of its template. Where two votes agree, the template is aligned with
the text: its key phrases must match verbatim, and enough of its weight must match around them.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatbook.llm import batches
from beatbook.llm.batches import TextBatch
from beatbook.llm.license_templates import TEMPLATES, LicenseTemplate

_INDEXED_WORDS = 8
_MIN_VOTES = 2
# Maximum distance of a word from its expected position, to tolerate a few insertions or deletions.
_MAX_SHIFT = 3
_SHIFTS = sorted(range(-_MAX_SHIFT, _MAX_SHIFT + 1), key=abs)
_COMPARISON_BATCH_SIZE = 2**18
_MAX_TEMPLATE_WORDS = 2**20
_MATCH_TYPE = "struct<template:long,label:string,word:long,score:double>"
_SCAN_RESULT_TYPE = f"struct<n_words:long,matches:array<{_MATCH_TYPE}>>"


class _CompiledTemplate(NamedTuple):
    """A template's word hashes, normalized word weights and key phrase spans."""

    words: np.ndarray
    shares: np.ndarray
    key_phrases: list[slice]


class _InvertedIndex(NamedTuple):
    """Index of template words. The postings of word ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    words: np.ndarray
    offsets: np.ndarray
    templates: np.ndarray
    positions: np.ndarray
    votes_needed: np.ndarray
    patterns: list[_CompiledTemplate]
    labels: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Scan each row for licenses and return its ``doc_id``, ``n_words`` and ``matches``.

    Rows with null or duplicate ids are included. Text is split on ASCII punctuation and whitespace,
    and A-Z is lowercased. A match has its ``template`` index, the ``label``, the zero-based ``word``
    position of the first key phrase, and a ``score``: the fraction of the template's weight that
    matched. Matches may overlap, and are sorted by word, then template. No shuffle is required.
    """
    index = _build_index(templates)
    scan_udf = batches.text_udf(
        lambda batch: _scan(batch, index, min_score), _SCAN_RESULT_TYPE
    )
    return docs.select("doc_id", scan_udf("text").alias("scan")).select(
        "doc_id", "scan.*"
    )


def _hash_batch_words(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, offsets = batch.words(batches.ALPHANUMERIC)
    return batches.hash_ranges(batch.data.lower(), starts, ends), offsets


def _hash_text_words(text: str) -> list[int]:
    return _hash_batch_words(TextBatch(pa.array([text])))[0].tolist()


def _locate_key_phrase(phrase: str, words: list[int]) -> slice:
    phrase_words = _hash_text_words(phrase)
    for start in range(len(words)):
        if phrase_words and words[start : start + len(phrase_words)] == phrase_words:
            return slice(start, start + len(phrase_words))
    raise ValueError(f"the key phrase {phrase!r} is not a run of words of its template")


def _build_index(templates: Sequence[LicenseTemplate]) -> _InvertedIndex:
    hashed_texts = [_hash_text_words(template.text) for template in templates]
    if not 0 < sum(map(len, hashed_texts)) <= _MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have from 1 to {_MAX_TEMPLATE_WORDS} words in all"
        )
    doc_freq = Counter(word for words in hashed_texts for word in set(words))
    patterns, postings = [], []
    for template_id, (template, words) in enumerate(zip(templates, hashed_texts)):
        key_spans = [
            _locate_key_phrase(phrase, words)
            for phrase in template.key_phrases or [template.text]
        ]
        weights = np.log(
            1 + len(hashed_texts) / np.array([doc_freq[word] for word in words])
        )
        patterns.append(
            _CompiledTemplate(
                np.array(words, dtype=np.uint64), weights / weights.sum(), key_spans
            )
        )
        # Without key phrases every word is required, so there is no need to index extra words.
        n_indexed = _INDEXED_WORDS if template.key_phrases else _MIN_VOTES
        rarest_positions = np.argsort(-weights, kind="stable")[:n_indexed]
        postings += [
            (words[position], template_id, position) for position in rarest_positions
        ]
    hashes, template_ids, positions = zip(*sorted(postings))
    words, counts = np.unique(np.array(hashes, dtype=np.uint64), return_counts=True)
    return _InvertedIndex(
        words,
        batches.counts_to_offsets(counts),
        np.array(template_ids),
        np.array(positions),
        np.minimum(np.bincount(template_ids), _MIN_VOTES),
        patterns,
        [template.label for template in templates],
    )


def _find_candidates(
    words: np.ndarray, offsets: np.ndarray, index: _InvertedIndex
) -> np.ndarray:
    """Return the (template id, text id, start position) rows that receive enough votes."""
    term_ids = batches.lookup_hashes(index.words, words)
    hit_positions = np.flatnonzero(term_ids >= 0)
    posting_offsets = batches.counts_to_offsets(
        np.diff(index.offsets)[term_ids[hit_positions]]
    )
    hit_positions = hit_positions[batches.offsets_to_group_ids(posting_offsets)]
    posting_ids = index.offsets[term_ids[hit_positions]] + batches.offsets_to_positions(
        posting_offsets
    )
    text_ids = np.searchsorted(offsets, hit_positions, "right") - 1
    votes = np.column_stack(
        [
            index.templates[posting_ids],
            text_ids,
            hit_positions - index.positions[posting_ids],
        ]
    )
    votes = votes[np.lexsort(votes.T[::-1])]
    group_starts = np.flatnonzero(np.diff(votes, axis=0, prepend=-1).any(axis=1))
    vote_counts = np.diff(group_starts, append=len(votes))
    return votes[
        group_starts[vote_counts >= index.votes_needed[votes[group_starts, 0]]]
    ]


def _score_candidates(
    words: np.ndarray,
    offsets: np.ndarray,
    pattern: _CompiledTemplate,
    candidates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's score (-1 if a key phrase is missing) and first key phrase start."""
    _, text_ids, starts = candidates.T
    length = len(pattern.words)
    positions = starts[:, None] + np.arange(-_MAX_SHIFT, length + _MAX_SHIFT)
    in_bounds = (positions >= offsets[text_ids, None]) & (
        positions < offsets[text_ids + 1, None]
    )
    windows = np.where(in_bounds, words.take(positions, mode="clip"), 0)
    word_hits = np.stack(
        [
            windows[:, _MAX_SHIFT + shift :][:, :length] == pattern.words
            for shift in _SHIFTS
        ]
    )
    phrase_hits = np.stack(
        [word_hits[:, :, span].all(axis=2) for span in pattern.key_phrases]
    )
    scores = np.where(
        phrase_hits.any(axis=1).all(axis=0), word_hits.any(axis=0) @ pattern.shares, -1
    )
    nearest_shifts = np.array(_SHIFTS)[phrase_hits[0].argmax(axis=0)]
    return (
        scores.round(9),
        starts + nearest_shifts + pattern.key_phrases[0].start - offsets[text_ids],
    )


def _scan(batch: TextBatch, index: _InvertedIndex, min_score: float) -> pa.Array:
    words, offsets = _hash_batch_words(batch)
    candidates = _find_candidates(words, offsets, index)
    template_ids, text_ids, _ = candidates.T
    scores = np.zeros(len(candidates))
    positions = np.zeros(len(candidates), dtype=np.int64)
    for template_id in np.unique(template_ids):
        rows = np.flatnonzero(template_ids == template_id)
        pattern = index.patterns[template_id]
        for chunk in np.array_split(
            rows, len(rows) * len(pattern.words) // _COMPARISON_BATCH_SIZE + 1
        ):
            scores[chunk], positions[chunk] = _score_candidates(
                words, offsets, pattern, candidates[chunk]
            )

    # Nearby start positions match the same notice. Deduplicate them, keeping the highest score.
    order = np.lexsort((-scores, template_ids, positions, text_ids))
    order = order[scores[order] >= min_score]
    match_keys = np.column_stack([text_ids, positions, template_ids])[order]
    best = order[np.diff(match_keys, axis=0, prepend=-1).any(axis=1)]
    matches = batches.to_struct_array(
        template=template_ids[best],
        label=pa.array(index.labels).take(template_ids[best]),
        word=positions[best],
        score=scores[best],
    )
    return batches.to_struct_array(
        n_words=np.diff(offsets),
        matches=batches.to_list_array(text_ids[best], matches, len(batch)),
    )
