"""Sentence-level toxicity scoring, trained on document labels by multiple-instance learning.

A sentence's toxicity probability is a logistic function of its hashed words and word stems. A
document is toxic if any of its sentences is (a noisy-or), so fitting the document labels teaches
the model which sentences are toxic. Weights are non-negative and a sentence without a weighted word
scores zero, so benign text neither dilutes toxic content nor accumulates into a false positive.
"""

import functools
import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from beatbook.llm import batches
from beatbook.llm.batches import TextBatch
from beatbook.llm.training import Sample, SampleLimits, draw_labelled_sample, minimise

_FEATURE_BITS = 32
_STEM_BYTES = (5, 7)
_SENTENCE_ENDS = bytes(byte in b".!?\n" for byte in range(256))
# Non-ASCII sentence terminators.
_UNICODE_SENTENCE_ENDS = "。．！？؟۔।॥։።"
_MULTIBYTE_CHAR_PATTERN = re.compile(rb"[\xc2-\xf4][\x80-\xbf]{1,3}")
# Minimum log-likelihood ratio to select a feature that is overrepresented in toxic documents.
_MIN_EVIDENCE = 3.0
_BIAS = -6.0
_SCORE_RESULT_TYPE = (
    "struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>"
)


class ToxicityModel(NamedTuple):
    """Sorted feature hashes, their weights, and the noisy-or leak term (the baseline hazard)."""

    features: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, text: Column, threshold: float = 0.5) -> Column:
        """Return the ``score`` of a text and its ``sentences`` that score at least ``threshold``.

        If only the whole text reaches ``threshold``, return its highest-scoring sentences instead.
        """
        return batches.text_udf(
            lambda batch: _score_batch(self, batch, threshold), _SCORE_RESULT_TYPE
        )(text)


class _Sentences(NamedTuple):
    """Sentence spans of a batch, with the hash and sentence index of each feature occurrence."""

    spans: batches.Spans
    features: np.ndarray
    owners: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    l1_penalty: float = 0.3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit on a sample, capped by ``limits``, of the documents whose ``label`` is 0 or 1 (toxic).

    ``l1_penalty`` is the regularisation strength, which keeps the weights sparse. Without any
    toxic label, every text scores about zero.
    """
    return fit_noisy_or(draw_labelled_sample(docs, labels, 2, limits, seed), l1_penalty)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``sentences`` per row, even for null or duplicate ids.

    Words are case-insensitive runs of letters, marks and digits of any script. Sentences end at a
    full stop, an exclamation or question mark, or a line feed. Each flagged one has its ``start``
    and ``end`` in code points and its ``score``. A text without words has the lowest score.
    """
    scored = docs.select("doc_id", model.judge(col("text"), threshold).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return docs.filter(model.judge(col("text"))["score"] < threshold)


def fit_noisy_or(
    sample: Sample, l1_penalty: float, max_iter: int = 300
) -> ToxicityModel:
    """Maximise the document-label likelihood, squaring parameters to keep weights non-negative."""
    chunks = [
        _featurize_sentences(batch) for batch in batches.iter_text_batches(sample.texts)
    ]
    is_toxic = sample.labels == 1
    features, llr = _select_features(chunks, is_toxic)
    sentence_idx, feature_idx = _find_feature_occurrences(chunks, features)
    candidates, candidate_idx = np.unique(sentence_idx, return_inverse=True)
    sentence_counts = np.concatenate([np.diff(chunk.spans.offsets) for chunk in chunks])
    doc_idx = batches.offsets_to_group_ids(batches.counts_to_offsets(sentence_counts))[
        candidates
    ]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights = params[1:]
        leak = params[0] ** 2 + 1e-6
        logits = np.bincount(
            candidate_idx, (sqrt_weights**2)[feature_idx], len(candidates)
        )
        hazard = leak + np.bincount(doc_idx, _hazard(logits), len(is_toxic))
        probability = -np.expm1(-hazard)
        loss = sample.weights @ np.where(is_toxic, -np.log(probability), hazard)
        hazard_grad = sample.weights * np.where(is_toxic, 1 - 1 / probability, 1)
        logit_grad = hazard_grad[doc_idx] / (1 + np.exp(-logits - _BIAS))
        weight_grad = (
            np.bincount(feature_idx, logit_grad[candidate_idx], len(sqrt_weights))
            + l1_penalty
        )
        return loss + l1_penalty * sqrt_weights @ sqrt_weights, 2 * params * np.append(
            hazard_grad.sum(), weight_grad
        )

    fitted = (
        minimise(objective, np.append(0.1, np.sqrt(np.minimum(llr / 10, 6))), max_iter)
        ** 2
    )
    is_active = fitted[1:] > 1e-2
    return ToxicityModel(features[is_active], fitted[1:][is_active], float(fitted[0]))


def _select_features(
    chunks: list[_Sentences], is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic documents, with their log-likelihood ratios."""
    doc_features = []
    toxic_features = []
    doc_offset = 0
    for chunk in chunks:
        doc_idx = (
            batches.offsets_to_group_ids(chunk.spans.offsets)[chunk.owners] + doc_offset
        )
        pairs = np.unique(
            doc_idx << _FEATURE_BITS | chunk.features, return_counts=True
        )[0]
        doc_features.append(pairs.astype(np.uint32))
        toxic_features.append(doc_features[-1][is_toxic[pairs >> _FEATURE_BITS]])
        doc_offset += len(chunk.spans.offsets) - 1
    doc_features = np.concatenate(doc_features)
    toxic_features = np.concatenate(toxic_features)
    doc_features.sort()
    features, toxic_count = np.unique(toxic_features, return_counts=True)
    total = np.searchsorted(doc_features, features, "right") - np.searchsorted(
        doc_features, features
    )
    base_rate = (len(toxic_features) + 0.5) / (len(doc_features) + 1)
    toxic_rate = toxic_count / total
    llr = toxic_count * np.log(toxic_rate / base_rate)
    llr += (total - toxic_count) * np.log(
        np.maximum(1 - toxic_rate, 1e-12) / (1 - base_rate)
    )
    selected = (toxic_rate > base_rate) & (llr >= _MIN_EVIDENCE)
    return features[selected], llr[selected]


def _find_feature_occurrences(
    chunks: list[_Sentences], features: np.ndarray
) -> np.ndarray:
    """Return the global sentence index and feature index of each occurrence of ``features``."""
    occurrences, offset = [], 0
    for chunk in chunks:
        feature_idx = batches.lookup_hashes(features, chunk.features)
        occurrences.append(
            np.stack([chunk.owners + offset, feature_idx])[:, feature_idx >= 0]
        )
        offset += len(chunk.spans.starts)
    return np.hstack(occurrences)


def _hazard(logits: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that a sentence is non-toxic. A noisy-or sums these."""
    return np.logaddexp(0, logits + _BIAS) - np.logaddexp(0, _BIAS)


@functools.lru_cache(maxsize=2**16)
def _normalize_char(encoded: bytes) -> bytes:
    """Lowercase letters and map non-word characters to ASCII dots or spaces, keeping byte length."""
    character = encoded.decode(errors="replace")[0]
    if unicodedata.category(character)[0] not in "LMN":
        return (b"." if character in _UNICODE_SENTENCE_ENDS else b" ") * len(encoded)
    lowered = character.lower().encode()
    return lowered if len(lowered) == len(encoded) else encoded


def _featurize_sentences(batch: TextBatch) -> _Sentences:
    lowered = _MULTIBYTE_CHAR_PATTERN.sub(
        lambda match: _normalize_char(match[0]), batch.data.lower()
    )
    starts, ends = batches.find_byte_runs(batches.ALPHANUMERIC, lowered)
    terminators = np.flatnonzero(
        np.frombuffer(lowered.translate(_SENTENCE_ENDS), dtype=bool)
    )
    word_offsets = np.union1d([0], np.searchsorted(starts, terminators))
    word_to_sentence = batches.offsets_to_group_ids(word_offsets).astype(np.int32)
    span_starts = starts[word_offsets[:-1]]
    span_ends = ends[word_offsets[1:] - 1]

    features = [batches.hash_ranges(lowered, starts, ends)]
    sentence_idx = [word_to_sentence]
    for width in _STEM_BYTES:
        long_words = np.flatnonzero(ends - starts > width)
        features.append(
            ~batches.hash_ranges(
                lowered, starts[long_words], starts[long_words] + width
            )
        )
        sentence_idx.append(word_to_sentence[long_words])
    spans = batches.Spans(
        span_starts, span_ends, np.searchsorted(span_starts, batch.offsets)
    )
    return _Sentences(
        spans, np.concatenate(features).astype(np.uint32), np.concatenate(sentence_idx)
    )


def _score_batch(model: ToxicityModel, batch: TextBatch, threshold: float) -> pa.Array:
    spans, features, sentence_idx = _featurize_sentences(batch)
    feature_idx = batches.lookup_hashes(model.features, features)
    known = feature_idx >= 0
    hazards = _hazard(
        np.bincount(
            sentence_idx[known], model.weights[feature_idx[known]], len(spans.starts)
        )
    )
    doc_idx = batches.offsets_to_group_ids(spans.offsets)
    doc_scores = -np.expm1(-model.leak - np.bincount(doc_idx, hazards, len(batch)))

    sentence_scores = -np.expm1(-hazards)
    max_scores = np.zeros(len(batch))
    np.maximum.at(max_scores, doc_idx, sentence_scores)
    doc_thresholds = np.where(
        doc_scores >= threshold, np.minimum(max_scores, threshold), threshold
    )
    flagged = np.flatnonzero(
        (sentence_scores >= doc_thresholds[doc_idx]) & (sentence_scores > 0)
    )
    sentences = batches.to_struct_array(
        start=batch.code_points_before(spans.starts[flagged], doc_idx[flagged]),
        end=batch.code_points_before(spans.ends[flagged], doc_idx[flagged]),
        score=sentence_scores[flagged],
    )
    return batches.to_struct_array(
        score=doc_scores,
        sentences=batches.to_list_array(doc_idx[flagged], sentences, len(batch)),
    )
